"""Token counts under a byte-level vocabulary of merged pairs.

Pre-tokens of many texts lie one after another in flat arrays. In each step every
sequence joins all places of its lowest-ranked pair at once, until no pair of any
sequence is in the vocabulary; the symbols that are left are counted. Texts are
worked through in slices, so memory does not grow with a batch or a text.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chairtime.llm.packing import SPLIT, added_tokens

SLICE_CHARS = 1 << 20
KNOWN_CHARS = 1 << 22  # counted pre-tokens that are remembered, in characters
LONG = 64  # bytes from which a sequence is joined on its own
NONE = np.int64(1) << 40


def _byte_names() -> list[str]:
    """The character that stands for each byte in a vocabulary: visible ones of Latin-1 for
    themselves, the others in order from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = sorted(set(range(256)) - visible)
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


def _every_other(linked: np.ndarray) -> np.ndarray:
    """Marks the first, third, ... item of each run; ``linked`` says whether an item continues a run."""
    at = np.arange(len(linked))
    return (at - np.maximum.accumulate(np.where(linked, 0, at))) % 2 == 0


class TokenCounter:
    """Counts tokens as the tokenizer with this JSON definition gives them."""

    def __init__(self, definition: bytes):
        import regex

        spec = json.loads(definition)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level vocabularies of merged pairs are supported")
        ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.bytes = np.array([ids[name] for name in _byte_names()], np.int64)
        self.split = regex.compile(SPLIT)
        added = added_tokens(definition)
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.known: dict[str, int] = {}
        self.known_chars = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def count_words(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        for k in np.flatnonzero(sizes > LONG):
            counts[k] = self._count_long(self.bytes[np.frombuffer(words[k], np.uint8)])
        short = np.flatnonzero(sizes <= LONG)
        symbols = self.bytes[np.frombuffer(b"".join(words[k] for k in short), np.uint8)]
        word = np.repeat(short, sizes[short])
        while len(symbols):
            same = word[1:] == word[:-1]
            rank = np.append(np.where(same, self._rank(symbols[:-1], symbols[1:]), NONE), NONE)
            heads = np.flatnonzero(np.append(True, ~same))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(heads, append=len(word)))
            places = np.flatnonzero((rank == lowest) & (rank < NONE))
            places = places[_every_other(np.diff(places, prepend=-2) == 1)]
            symbols[places] = self.joined[rank[places]]
            left = np.ones(len(word), bool)
            left[places + 1] = False
            done = left & (lowest == NONE)
            counts += np.bincount(word[done], minlength=len(words))
            left &= lowest < NONE
            word, symbols = word[left], symbols[left]
        return counts

    def _count_long(self, symbols: np.ndarray) -> int:
        """The same for one long sequence. Places wait under the rank of their pair, so a
        step visits only those that it joins."""
        n = left = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), NONE)
        waiting: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def wait(places: np.ndarray) -> None:
            places = places[rank[places] < NONE]
            places = places[np.argsort(rank[places], kind="stable")]
            firsts = np.flatnonzero(np.diff(rank[places], prepend=-1))
            for group in np.split(places, firsts[1:]) if len(places) else ():
                key = int(rank[group[0]])
                if key not in waiting:
                    heapq.heappush(queue, key)
                waiting[key].append(group)

        wait(np.arange(n))
        while queue:
            lowest = heapq.heappop(queue)
            places = np.unique(np.concatenate(waiting.pop(lowest)))
            places = places[rank[places] == lowest]
            places = places[_every_other(np.append(False, after[places[:-1]] == places[1:])[:len(places)])]
            second = after[places]
            symbols[places], rank[second], left = self.joined[lowest], NONE, left - len(places)
            after[places] = after[second]
            inner = places[after[places] < n]
            before[after[inner]] = inner
            changed = np.union1d(places, before[places])
            changed = changed[changed >= 0]
            rank[changed] = NONE
            inner = changed[after[changed] < n]
            rank[inner] = self._rank(symbols[inner], symbols[after[inner]])
            wait(changed)
        return left

    def _slices(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of a text, some at a time. Where a slice ends, its last two are
        read again with what follows, since that may change them."""
        start, reach = 0, SLICE_CHARS
        while start < len(text):
            words = self.split.findall(text, start, start + reach)
            if start + reach < len(text):
                if len(words) < 3:
                    reach *= 2
                    continue
                del words[-2:]
            yield words
            start, reach = start + sum(map(len, words)), SLICE_CHARS

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; 0 for null. An added token that stands in a text counts as one."""
        totals: list[int] = []
        held: list[tuple[int, list[str]]] = []
        chars = 0

        def settle() -> None:
            if self.known_chars > KNOWN_CHARS:
                self.known.clear()
                self.known_chars = 0
            new = list(set().union(*(words for _, words in held)) - self.known.keys())
            self.known_chars += sum(map(len, new))
            self.known.update(zip(new, self.count_words([w.encode() for w in new]).tolist(), strict=True))
            for k, words in held:
                totals[k] += sum(map(self.known.__getitem__, words))
            held.clear()

        for k, text in enumerate(texts):
            parts = self.added.split(text or "") if self.added else [text or ""]
            totals.append(len(parts) - 1)
            for part in parts:
                for words in self._slices(part):
                    held.append((k, words))
                    chars += sum(map(len, words))
                    if chars >= SLICE_CHARS:
                        settle()
                        chars = 0
        settle()
        return totals


@lru_cache(maxsize=1)
def token_counter(definition: bytes) -> TokenCounter:
    """The counter of a definition, built once per Python worker."""
    return TokenCounter(definition)


def count_tokens(text: Column, definition: bytes) -> Column:
    """Number of tokens of each text under a tokenizer's JSON ``definition``, without begin
    or end tokens; 0 for null and empty texts."""
    @F.arrow_udf("bigint")
    def counted(column: pa.Array) -> pa.Array:
        return pa.array(token_counter(definition).count(t.as_py() for t in column), pa.int64())

    return counted(text)
