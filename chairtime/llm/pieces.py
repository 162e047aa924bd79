"""SentencePiece encoding and decoding with a given model.

The different words of a batch are joined to one string, whose suffix array gives
every place where a piece of the model stands by binary search. These places are
edges from a start to an end. Sorted by position, they are relaxed: in each word the
best edge that spans two neighbouring symbols joins them, until none is left. For a
model of merged pairs this order, best score first, is what makes the result that of
the model.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Texts are cut into words where no piece of the model can reach across: before a mark
# for a space, and if the model allows it also after a letter or digit before a sign.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
SHORT_WORDS = re.compile(rf"{SPACE}*(?:_|[^\w{SPACE}])*[^\W_]+|{SPACE}*(?:_|[^\w{SPACE}])+|{SPACE}+")
CROSSING = re.compile(r"[^\W_][\W_]")
CHUNK_CHARS = 150_000  # of different words that are searched at a time
SLICE_CHARS = 2_000_000  # of texts that are encoded at a time
HELD_WORDS = 250_000  # whose ids are kept for later texts; beyond it, words are collected anew
LONG_WORD = 48
NO_RANK = np.int64(1) << 40
FULL = np.int64((1 << 63) - 1)  # three codes with every bit set


def _packed(codes: np.ndarray) -> np.ndarray:
    """Three codes of 21 bits as one integer that sorts like them."""
    return codes[:, 0] << 42 | codes[:, 1] << 21 | codes[:, 2]


class KnownWords:
    """Words numbered in the order they were met, and the ids of each, end to end."""

    def __init__(self):
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)


class PieceTable:
    """The ordinary pieces of a model file, ready for searching."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [source.id_to_piece(i) for i in range(len(source))]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in range(len(source))]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(len(source)) if source.is_byte(i)}
        self.unknown = source.unk_id()
        plain = [i for i in range(len(source)) if not special[i] and not source.is_byte(i)]
        self.single = {names[i]: i for i in plain if len(names[i]) == 1}
        longer = sorted((i for i in plain if len(names[i]) > 1), key=names.__getitem__)
        self.width = max(map(len, (names[i] for i in longer)), default=1)
        self.words = WORDS if any(CROSSING.search(names[i]) for i in longer) else SHORT_WORDS
        self.ids = np.array(longer, np.int64)
        self.lengths = np.array([len(names[i]) for i in longer], np.int64)
        self.columns = -(-self.width // 3)
        codes = np.zeros((len(longer), 3 * self.columns), np.int64)
        for row, i in enumerate(longer):
            codes[row, :len(names[i])] = [ord(c) + 1 for c in names[i]]
        self.codes = [_packed(codes[:, 3 * k:3 * k + 3]) for k in range(self.columns)]
        self.masks = [_packed(np.where(codes[:, 3 * k:3 * k + 3] > 0, (1 << 21) - 1, 0)) for k in range(self.columns)]
        self.ranks = np.array([round(-source.get_score(i)) for i in range(len(source))], np.int64)
        self.bytes = [bytes([int(n[3:5], 16)]) if source.is_byte(i) else b"" if source.is_control(i) else
                      n.replace(SPACE, " ").encode() for i, n in enumerate(names)]

    def edges(self, text: np.ndarray) -> np.ndarray:
        """``table[start, length]``: id of the piece that stands there, or -1. ``text`` holds
        code points plus one, and 0 between words."""
        padded = np.append(text, np.zeros(3 * self.columns + 2, np.int64))
        heads = _packed(np.stack([padded[:-2], padded[1:-1], padded[2:]], axis=1))
        key, reach = heads, 3
        while True:  # suffixes are told apart as far as the longest piece
            suffixes = np.argsort(key)
            key = key[suffixes]
            rank = np.empty(len(key), np.int64)
            rank[suffixes] = np.cumsum(np.append(0, key[1:] != key[:-1]))
            if reach >= self.width:
                break
            key = rank * (len(rank) + 1) + np.append(rank[reach:], np.zeros(reach, np.int64))
            reach *= 2
        suffixes = suffixes[suffixes < len(text)]
        first, last = self._ranges(heads, suffixes)
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        spot = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + first[piece]
        table = np.full((len(text), self.width + 1), -1, np.int32)
        table[suffixes[spot], self.lengths[piece]] = self.ids[piece]
        return table

    def _ranges(self, heads: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every piece the places of the first suffix that begins with it and of the first one after these."""
        ordered = heads[suffixes]
        first = np.searchsorted(ordered, self.codes[0])
        last = np.searchsorted(ordered, self.codes[0] | ~self.masks[0] & FULL, "right")
        longer = np.flatnonzero((self.lengths > 3) & (first < last))
        low, high = first[longer], last[longer]
        first[longer] = self._bound(heads, suffixes, longer, low, high, False)
        last[longer] = self._bound(heads, suffixes, longer, first[longer], high, True)
        return first, last

    def _bound(self, heads: np.ndarray, suffixes: np.ndarray, pieces: np.ndarray, low: np.ndarray, high: np.ndarray,
               after: bool) -> np.ndarray:
        """For each of ``pieces``, which share their first three characters with the suffixes from ``low`` to
        ``high``, the first of these that is not before it, or with ``after`` the first that is behind all it begins."""
        masks, codes = [m[pieces] for m in self.masks], [c[pieces] for c in self.codes]
        while (low < high).any():
            middle = (low + high) // 2
            start = suffixes[np.minimum(middle, len(suffixes) - 1)]
            before, same = np.zeros(len(low), bool), np.ones(len(low), bool)
            for k in range(1, self.columns):
                here = heads[np.minimum(start + 3 * k, len(heads) - 1)] & masks[k]
                before |= same & (here < codes[k])
                same &= here == codes[k]
            right = (before | (same & after)) & (low < high)
            low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
        return low

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: the ids of word ``i`` are ``ids[ends[i]:ends[i + 1]]``."""
        joined = "\0".join(words) + "\0"
        text = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        text[starts + sizes] = 0
        table = self.edges(text)
        length = np.where(text > 0, 1, 0)
        for word in np.flatnonzero(sizes > LONG_WORD):
            self._relax_long(table, length, int(starts[word]), int(starts[word] + sizes[word]))
        self._relax(table, length, starts[sizes <= LONG_WORD], sizes[sizes <= LONG_WORD])
        kept = np.flatnonzero(length)
        ids = np.where(length[kept] > 1, table[kept, np.minimum(length[kept], self.width)], -1)
        chars, which = np.unique(text[kept[ids < 0]], return_inverse=True)
        spelt = [self._spelt(chr(c - 1)) for c in chars]
        counts = np.ones(len(ids), np.int64)
        counts[ids < 0] = np.array([len(c) for c in spelt], np.int64)[which]
        flat = np.repeat(ids, counts)
        flat[flat < 0] = [i for w in which.tolist() for i in spelt[w]]
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(kept, np.append(starts, len(text)))]
        return flat, ends

    def _spelt(self, char: str) -> list[int]:
        """A single character: its own piece, or else its bytes."""
        own = self.single.get(char)
        return [own] if own is not None else [self.byte_ids.get(x, self.unknown) for x in char.encode()]

    def _relax(self, table: np.ndarray, length: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Join symbols in all words at once, one join per word and round."""
        word = np.repeat(np.arange(len(starts)), sizes)
        symbols = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[word]
        while len(symbols) > 1:
            spans = length[symbols[:-1]] + length[symbols[1:]]
            piece = table[symbols[:-1], np.minimum(spans, self.width)]
            fits = (word[1:] == word[:-1]) & (spans <= self.width) & (piece >= 0)
            key = np.where(fits, self.ranks[piece] * 64 + symbols[:-1] - starts[word[:-1]], NO_RANK)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(np.append(key, NO_RANK), heads)
            chosen = np.flatnonzero((key == np.repeat(best, np.diff(heads, append=len(word)))[:-1]) & fits)
            if not len(chosen):
                return
            length[symbols[chosen]] = spans[chosen]
            length[symbols[chosen + 1]] = 0
            going = np.repeat(best < NO_RANK, np.diff(heads, append=len(word)))
            going[chosen + 1] = False
            word, symbols = word[going], symbols[going]

    def _relax_long(self, table: np.ndarray, length: np.ndarray, start: int, end: int) -> None:
        """The same for one long word, with a queue of joins."""
        rows, n = table[start:end], end - start
        size, before = [1] * n, list(range(-1, n - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and a + size[a] < n:
                span = size[a] + size[a + size[a]]
                if span <= self.width and rows[a, span] >= 0:
                    heapq.heappush(queue, (int(self.ranks[rows[a, span]]), a, span))

        for a in range(n):
            offer(a)
        while queue:
            _, a, span = heapq.heappop(queue)
            b = a + size[a]
            if not size[a] or b >= n or size[a] + size[b] != span:
                continue
            size[a], size[b] = span, 0
            if a + span < n:
                before[a + span] = a
            offer(a)
            offer(before[a])
        length[start:end] = size

    def encode(self, texts: Iterable[str | None]) -> pa.ListArray:
        """Ids of each text: spaces become marks and one is put in front."""
        out, held, chars, words = [], [], 0, KnownWords()
        for text in texts:
            held.append(text)
            chars += len(text or "")
            if chars >= SLICE_CHARS:
                out.append(self._encode_slice(held, words))
                held, chars = [], 0
                if len(words.numbers) > HELD_WORDS:
                    words = KnownWords()
        return pa.concat_arrays([*out, self._encode_slice(held, words)])

    def _learn(self, words: KnownWords) -> None:
        """Encode the words that have a number but no ids yet."""
        parts, sizes = [words.ids], [words.sizes]
        fresh = islice(words.numbers, len(words.sizes), None)
        while True:
            chunk, chars = [], 0
            for word in fresh:
                chunk.append(word)
                chars += len(word) + 1
                if chars >= CHUNK_CHARS:
                    break
            if not chunk:
                break
            ids, ends = self.encode_words(chunk)
            parts.append(ids.astype(np.int32))
            sizes.append(np.diff(ends))
        words.ids, words.sizes = np.concatenate(parts), np.concatenate(sizes)

    def _encode_slice(self, texts: list[str | None], words: KnownWords) -> pa.ListArray:
        number = words.numbers.__getitem__
        rows = [np.array(list(map(number, self.words.findall(SPACE + t.replace(" ", SPACE)))), np.int32) if t else
                np.zeros(0, np.int32) for t in texts]
        self._learn(words)
        ids, sizes = words.ids, words.sizes
        starts, out = np.cumsum(sizes) - sizes, [pa.array([], pa.list_(pa.int32()))]
        for k in range(0, len(rows), 512):
            used = np.concatenate(rows[k:k + 512])
            ends = np.append(0, np.cumsum(sizes[used]))
            at = np.arange(ends[-1]) + np.repeat(starts[used] - ends[:-1], sizes[used])
            bounds = ends[np.append(0, np.cumsum([len(row) for row in rows[k:k + 512]]))]
            out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[at], pa.int32())))
        return pa.concat_arrays(out)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space that encoding put in front."""
        ids = ids.fill_null([]) if ids.null_count else ids
        sizes = np.array([len(b) for b in self.bytes])
        starts, content = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(self.bytes), np.uint8)
        bounds, out = ids.offsets.to_numpy(), []
        for k in range(0, len(ids), 512):
            at = bounds[k:k + 513]
            row = ids.values[at[0]:at[-1]].to_numpy()
            ends = np.append(0, np.cumsum(sizes[row]))
            spelt = content[np.arange(ends[-1]) + np.repeat(starts[row] - ends[:-1], sizes[row])].tobytes()
            cuts = ends[at - at[0]].tolist()
            out += [spelt[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.array(out, pa.string())


def encode_pieces(text: Column, model: bytes) -> Column:
    """Ids of each text under the model file ``model``; none for null and empty texts."""
    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model)
        for column in columns:
            yield table.encode(text.as_py() for text in column)

    return encoded(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each list of ids; null for null."""
    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model)
        for column in columns:
            yield pc.if_else(column.is_null(), None, table.decode(column))

    return decoded(ids)


def proven_pieces(text: Column, model: bytes) -> Column:
    """``(ids, round_trip)`` of each text: its ids, and whether these decode to it again. Null and empty
    texts have no ids and decode to the empty text. One worker does both, so texts are sent once."""
    @F.arrow_udf("ids array<int>, round_trip boolean")
    def coded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model)
        for column in columns:
            ids = table.encode(text.as_py() for text in column)
            same = pc.equal(table.decode(ids), pc.fill_null(column.cast(pa.string()), ""))
            yield pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"])

    return coded(text)
