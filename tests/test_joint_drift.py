"""Drift of features together, against kernel sums over all pairs."""

import time
from datetime import date, timedelta

import numpy as np

from chairtime.operators import joint_drift as jd

FEATURES = ("a", "b", "c")


def pairwise(x, y):
    mean = lambda u, v: np.exp(-((u[:, None] - v[None]) ** 2).sum(-1) / len(FEATURES)).mean()
    return mean(x, x) - 2 * mean(x, y) + mean(y, y)


def test_shuffles_are_permutations():
    for size in (1, 2, 7, 16, 1000):
        goals = jd.shuffled(np.arange(size), size, 3, 20)
        assert (np.sort(goals, axis=0) == np.arange(size)[:, None]).all()
    kept = (jd.shuffled(np.arange(1000), 1000, 5, 400) < 100)
    assert 0.08 < kept[:300].mean() < 0.12 and np.std(kept[:300].sum(axis=0)) > 3  # hypergeometric: 4.35


def test_shuffles_take_little_time():
    begun = time.process_time()
    np.cos(np.linspace(0, 50, 12_000_000))
    unit = time.process_time() - begun  # of this machine
    begun = time.process_time()
    for seed in range(10):
        jd.shuffled(np.arange(1000), 300_000, seed)
    assert time.process_time() - begun < 0.9 * unit


def test_cosines_and_sines():
    angle = np.append(np.linspace(-60, 60, 10_001), [0, np.pi, -np.pi, 1e6])
    cos, sin = jd.cos_sin(angle)
    assert np.allclose(cos, np.cos(angle), rtol=0, atol=1e-14) and np.allclose(sin, np.sin(angle), rtol=0, atol=1e-14)


def test_equals_sums_over_all_pairs(spark):
    rng = np.random.default_rng(1)
    ref = rng.normal(size=(600, 3)) * [1, 5, 0] + [0, 3, 7]
    # The last days have the same features one by one, but a and b now move together.
    days, live = [], []
    for k in range(40):
        a = rng.normal(size=15)
        b = a if k >= 30 else rng.normal(size=15)
        days += [date(2025, 4, 1) + timedelta(days=k)] * 15
        live += np.stack([a, 5 * b + 3, np.full(15, 7.0)], axis=1).tolist()
    live = np.array(live)
    live[0, 0] = np.nan
    names = ", ".join(f"{f} double" for f in FEATURES)
    r = spark.createDataFrame([(f"r{k}", *map(float, v)) for k, v in enumerate(ref)], f"key string, {names}")
    v = spark.createDataFrame([(k, d, *map(float, v)) for k, (d, v) in enumerate(zip(days, live, strict=True))],
                              f"key long, day date, {names}")
    ends = jd.window_ends(days[0], days[-1])
    assert ends[-1] >= days[0] > ends[-1] - timedelta(days=7)
    got = {x.window_end: x for x in jd.joint_drift(r, v, FEATURES, [*ends, date(2030, 1, 1)], days=10).collect()}
    assert set(got) == set(ends)
    scale = lambda x: np.nan_to_num((x - ref.mean(0)) / np.where(ref.std(0) > 1e-9, ref.std(0), 1))
    for end, x in got.items():
        inside = np.array([end - timedelta(days=10) < d <= end for d in days])
        want = pairwise(scale(ref), scale(live[inside]))
        assert x.live_rows == inside.sum() and abs(x.mmd2 - want) <= max(0.05 * want, 0.002)
    assert got[ends[0]].drifted and not got[ends[2]].drifted

    pool, m = np.concatenate([scale(ref), scale(live[-150:])]), 150
    chance = [pairwise(p[m:], p[:m]) for p in (rng.permutation(pool) for _ in range(100))]
    assert 0.8 < got[ends[0]].threshold / np.quantile(chance, 0.95) < 1.25
