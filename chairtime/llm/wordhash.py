"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

The functions read the UTF-8 buffers of a column directly, a few megabytes of rows
at a time, so no Python string is built per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BLANK = b"\x20\x09\x0a\x0b\x0c\x0d"


def byte_classes(punctuation: bool = False) -> np.ndarray:
    """Class of every byte: 0 white space, 1 word, and with ``punctuation`` 2 for
    ASCII marks, so that a run of marks is a word of its own."""
    classes = np.ones(256, np.uint8)
    if punctuation:
        for low, high in ((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)):
            classes[low:high + 1] = 2
    classes[np.frombuffer(BLANK, np.uint8)] = 0
    return classes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_keys(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) | np.uint64(1)


def hashed_words(column: pa.Array, classes: np.ndarray, fold_case: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For successive runs of rows: ``(offsets, hashes)``, where the words of the
    run's row ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``. Null texts have no words."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)
    fold = np.arange(256, dtype=np.uint8)
    if fold_case:
        fold[0x41:0x5B] += 0x20
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        yield _hash_run(fold[data[ends[row]:ends[last]]], ends[row:last + 1] - ends[row], classes)
        row = last


def _hash_run(text: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kind = classes[text]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    firsts = ends[:-1][ends[:-1] < len(text)]
    begins[firsts] = kind[firsts] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(len(ends), np.int64), np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(text))
    place = np.arange(starts[0], len(text)) - np.repeat(starts, lengths)
    values = odd_keys(int(lengths.max()))[place]
    values *= np.where(kind != 0, text.astype(np.uint16) + 1, 0)[starts[0]:].astype(np.uint64)
    return np.searchsorted(starts, ends), mix(np.add.reduceat(values, starts - starts[0]))


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`hashed_words`, with each row's sorted distinct shingles of ``size``
    words. A shorter text is one shingle; a text without words has none."""
    keys = odd_keys(size, seed=1)
    for ends, words in hashed_words(column, byte_classes(), fold_case=True):
        counts = np.diff(ends)
        rows = np.repeat(np.arange(len(counts)), counts)
        grams = np.zeros(len(words), np.uint64)
        for k in range(min(size, len(words))):
            # words past the end of a short text count as absent
            inside = np.arange(len(words)) + k < ends[1:][rows]
            grams[:len(words) - k] += np.where(inside[:len(words) - k], words[k:] * keys[k], np.uint64(0))
        spot = np.arange(len(words)) - ends[:-1][rows]
        keep = spot < np.maximum(counts - size + 1, 1)[rows]
        grams, rows = mix(grams[keep]), rows[keep]
        bounds = np.searchsorted(rows, np.arange(len(counts) + 1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            grams[a:b].sort()
        fresh = np.ones(len(grams), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
        yield np.searchsorted(rows[fresh], np.arange(len(counts) + 1)), grams[fresh]
