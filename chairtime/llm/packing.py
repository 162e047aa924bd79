"""Packing of tokenised documents into fixed windows by best-fit decreasing.

A document that is longer than a window is first cut into full windows. The rests,
longest first, each go to the open window with the least room that still fits, which
a segment tree over remaining room finds in a few steps.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 2048
END_ID = 1
GROUP_DOCS = 16384
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def added_tokens(definition: bytes) -> dict[str, int]:
    """The tokens that a tokenizer's JSON definition adds to its vocabulary, with their ids."""
    added = json.loads(definition)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in added}


def byte_bpe(ranks: bytes, added: dict[str, int] | None = None, definition: bytes | None = None) -> Callable[[str], list[int]]:
    """An encoder for the content of a ``.tiktoken`` rank file, which lacks the ``added`` tokens.

    Its pattern gives up on runs of about a million white spaces. The tokenizer's JSON
    ``definition`` encodes such texts alike, but takes longer, so it is kept for them."""
    import tiktoken
    from tokenizers import Tokenizer

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added or {})
    slow: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            if definition is None:
                raise
            if not slow:
                slow.append(Tokenizer.from_str(definition.decode()))
            return slow[0].encode(text, add_special_tokens=False).ids

    return encode


class OpenWindows:
    """Open windows by remaining room, with a segment tree of how many there are."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest window with ``need`` room."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right is under an ancestor
                node >>= 1
                if not node:
                    return None
            node += 1
            if node & (node - 1) == 0:  # stepped over the right edge
                return None
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """For each length (1 to ``window``) the number of its window and its offset there."""
    opened, n = OpenWindows(window), 0
    at, offsets = [0] * len(lengths), [0] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room, at[k] = opened.take(lengths[k]) or (window, n)
        n = max(n, at[k] + 1)
        offsets[k] = window - room
        if room > lengths[k]:
            opened.put(room - lengths[k], at[k])
    return at, offsets


def pack(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
         end_id: int = END_ID, group_docs: int = GROUP_DOCS, added: dict[str, int] | None = None,
         definition: bytes | None = None) -> DataFrame:
    """Pieces of documents: ``<id_col>, start, length, ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset``. Each document is its tokens and ``end_id``; a null
    or empty text is the latter alone. Where a text holds one of the ``added`` tokens, that
    is one token.

    Each task packs its own rows, up to ``group_docs`` rests at a time, so nothing is
    shuffled and a task holds that many rests of under ``window`` tokens at most. Rows
    repeated under one id are packed each. Sequence ids are unique, but have gaps between
    tasks. Other columns are not read.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(ranks, added, definition)
        task, done = TaskContext.get().partitionId() << 33, 0
        rests, kind = [], None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3), strict=True)],
                [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def close() -> pa.RecordBatch:
            nonlocal done
            at, offsets = best_fit([r[2] for r in rests], window)
            out = table([(*r, task + done + a, o) for r, a, o in zip(rests, at, offsets, strict=True)])
            done += max(at) + 1
            rests.clear()
            return out

        for batch in batches:
            kind, full = batch.column(0).type, []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    row = (key, start, len(piece), piece.tobytes(), len(ids))
                    if len(piece) == window:
                        full.append((*row, task + done, 0))
                        done += 1
                    else:
                        rests.append(row)
                if len(full) >= 1024:
                    yield table(full)
                    full = []
                if len(rests) >= group_docs:
                    yield close()
            if full:
                yield table(full)
        if rests:
            yield close()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        packed, f"`{id_col}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
