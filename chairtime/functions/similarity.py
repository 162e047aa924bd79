"""Partial similarity between a free text and dictionary aliases.

Score(t, a): with s the shorter string (length m) and l the longer, every window
w of l of length m is compared with s, including the partial windows cut at either
end of l; the window score is 200 * LCS(s, w) / (m + |w|), LCS being the longest
common subsequence of characters. Equal lengths are tried both ways, empty text
scores 0, and 100 means containment.

LCS uses the bit-parallel recurrence (one machine word holds the row of the
shorter string), vectorised with numpy across all windows of the longer string,
so a text of length L against an alias of length m costs O(m) array steps of
size L + m. Strings longer than 62 characters on the short side fall back to
a vectorised dynamic programme.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

_WORD_BITS = 62


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)


def _popcount(x: np.ndarray) -> np.ndarray:
    return np.unpackbits(x.view(np.uint8)).reshape(-1, 64).sum(axis=1)


def _window_lcs_bits(short: str, padded: np.ndarray, n_windows: int) -> np.ndarray:
    m = len(short)
    masks: dict[int, int] = {}
    for i, ch in enumerate(short):
        masks[ord(ch)] = masks.get(ord(ch), 0) | (1 << i)
    full = (1 << m) - 1
    char_masks = np.array([masks.get(int(c), 0) for c in padded], dtype=np.int64)
    v = np.full(n_windows, full, dtype=np.int64)
    for k in range(m):
        u = v & char_masks[k:k + n_windows]
        v = ((v + u) | (v - u)) & full
    return _popcount((~v) & full)


def _window_lcs_dp(short: str, padded: np.ndarray, n_windows: int) -> np.ndarray:
    m = len(short)
    s_codes = _codes(short)
    prev = [np.zeros(n_windows, dtype=np.int64) for _ in range(m + 1)]
    for k in range(m):
        chars = padded[k:k + n_windows]
        cur = [np.zeros(n_windows, dtype=np.int64)]
        for i in range(1, m + 1):
            same = chars == s_codes[i - 1]
            best = np.maximum(prev[i], cur[i - 1])
            cur.append(np.where(same, prev[i - 1] + 1, best))
        prev = cur
    return prev[m]


def _one_way(short: str, long: str) -> float:
    m = len(short)
    if m == 0:
        return 0.0
    pad = np.full(m - 1, -1, dtype=np.int64)
    padded = np.concatenate([pad, _codes(long), pad])
    n_windows = len(long) + m - 1
    starts = np.arange(n_windows) - (m - 1)
    lengths = np.minimum(starts + m, len(long)) - np.maximum(starts, 0)
    if m <= _WORD_BITS:
        lcs = _window_lcs_bits(short, padded, n_windows)
    else:
        lcs = _window_lcs_dp(short, padded, n_windows)
    scores = 200.0 * lcs / (m + lengths)
    return float(scores.max())


def partial_score(text: str, alias: str) -> float:
    """Best window score of the shorter string against the longer one."""
    if not text or not alias:
        return 0.0
    if len(text) < len(alias):
        return _one_way(text, alias)
    if len(alias) < len(text):
        return _one_way(alias, text)
    return max(_one_way(text, alias), _one_way(alias, text))


def _overlap(a: Counter, b: Counter) -> int:
    return sum(min(n, b[ch]) for ch, n in a.items() if ch in b)


def best_alias(text: str, aliases: list[tuple[str, str]]) -> tuple[float, str | None]:
    """(best score, class) over ``aliases`` given as (alias key, class) in
    dictionary order; the earliest alias wins ties.

    Contained aliases score 100 and are found with a substring test first. The
    other aliases are visited in order of an upper bound on their score (the
    shared character multiset bounds the LCS), and the scan stops once no
    remaining alias can reach the best score found.
    """
    if not text:
        return 0.0, None
    for key, klass in aliases:
        if key and (key in text if len(key) <= len(text) else text in key):
            return 100.0, klass
    text_chars = Counter(text)
    bounds = []
    for pos, (key, klass) in enumerate(aliases):
        if not key:
            continue
        m = min(len(key), len(text))
        c = min(_overlap(Counter(key), text_chars), m)
        bounds.append((200.0 * c / (m + c) if c else 0.0, pos, key, klass))
    bounds.sort(key=lambda b: (-b[0], b[1]))
    best, best_pos, best_class = 0.0, None, None
    for bound, pos, key, klass in bounds:
        if bound < best or (bound == best and best_pos is not None and pos > best_pos):
            break
        score = partial_score(text, key)
        if score > best or (score == best and (best_pos is None or pos < best_pos)):
            best, best_pos, best_class = score, pos, klass
    return best, best_class
