"""Drift of all features together, also where each one alone looks unchanged.

The distance of two samples is the maximum mean discrepancy with a Gaussian kernel. Its
kernel sums run over all pairs of rows; random Fourier features turn them into sums over
rows, which Spark adds up like any other aggregate.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.operators.common import dense_order_index

FREQUENCIES = 4096  # relative error of a distance: about 1 / sqrt(FREQUENCIES)
SHUFFLE_FREQUENCIES = 256  # enough for the spread of chance distances
SHUFFLES = 200
SLICE = 1000  # rows whose Fourier features are in memory at a time


def window_ends(first: date, last: date, step: int = 7) -> list[date]:
    """``last`` and every ``step``-th day before it, back to ``first``."""
    return [last - timedelta(days=d) for d in range(0, (last - first).days + 1, step)]


def shuffled(places: np.ndarray, size: int, seed: int, shuffles: int = SHUFFLES) -> np.ndarray:
    """Where ``places`` of 0..size-1 go in each of several permutations, one a column. A place's
    goal depends on nothing but the arguments, so tasks agree without exchanging anything."""
    bits = max(4, (size - 1).bit_length())
    kind = np.uint32 if bits <= 32 else np.uint64  # only the lowest bits matter
    mask, half = kind((1 << bits) - 1), kind(bits // 2)
    keys = np.random.default_rng(seed).integers(0, 1 << 62, (4, 2, shuffles), dtype=np.uint64)
    odd, added = (keys[:, 0] | np.uint64(1)).astype(kind), keys[:, 1].astype(kind)

    def step(x: np.ndarray, column) -> np.ndarray:
        for factor, term in zip(odd, added, strict=True):
            x = x * factor[column]
            x += term[column]
            x &= mask
            x ^= x >> half
        return x

    # Each step permutes 0..mask; walking on until inside permutes 0..size-1.
    x = step(places.astype(kind)[:, None], slice(None))
    flat = x.reshape(-1)
    outside = np.flatnonzero(flat >= size)
    while len(outside):
        moved = step(flat[outside], outside % shuffles)
        flat[outside] = moved
        outside = outside[moved >= size]
    return x.astype(np.int64)


def cos_sin(angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both from the tangent of half the angle, the only one of the three that numpy computes
    for several numbers at once."""
    tangent = np.tan(angle / 2)
    share = tangent * tangent
    share += 1
    np.divide(2, share, out=share)
    tangent *= share
    share -= 1
    return share, tangent


def scaled(df: DataFrame, features, scales: dict) -> F.Column:
    """The features in units of the reference's deviation from its mean; missing ones 0."""
    def one(f: str) -> F.Column:
        value = F.col(f).cast("double")
        unit = (value - F.lit(scales[f"{f}_mean"] or 0.0)) / F.lit(scales[f"{f}_sd"] or 1.0)
        return F.when(value.isNull() | F.isnan(value), 0.0).otherwise(unit)
    return F.array(*map(one, features))


def joint_drift(ref: DataFrame, live: DataFrame, features, ends: list[date], days: int = 30, seed: int = 42) -> DataFrame:
    """``window_end, live_rows, mmd2, threshold, drifted`` for each window of ``days`` days that
    has live rows. ``ref`` and ``live`` have a unique ``key``, ``live`` also a ``day``.

    ``threshold`` is the 95th percentile of the distance after the rows of both sides were
    dealt out again at random, to sides of the same sizes.
    """
    spark, features = ref.sparkSession, list(features)
    number = {f: F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in features}
    scales = ref.agg(*[F.avg(c).alias(f"{f}_mean") for f, c in number.items()],
                     *[F.stddev_pop(c).alias(f"{f}_sd") for f, c in number.items()], F.count(F.lit(1)).alias("rows")).first().asDict()
    per_day = {r.day: r["count"] for r in live.groupBy("day").count().collect()}
    n = scales["rows"]
    windows = []  # number, first and last place of its live rows
    for k, end in enumerate(ends):
        start = end - timedelta(days=days - 1)
        first = n + sum(c for day, c in per_day.items() if day < start)
        size = sum(c for day, c in per_day.items() if start <= day <= end)
        if size:
            windows.append((k, first, first + size))

    columns = [F.col("key").cast("string").alias("key"), F.col("day"), scaled(ref, features, scales).alias("x")]
    rows = ref.withColumn("day", F.lit(None).cast("date")).select(*columns).unionByName(live.select(*columns))
    # Reference rows come first, then live rows by day; within a day in the order of a hash.
    placed = dense_order_index(rows.withColumn("hash", F.xxhash64("key")), "day", "hash", "place", bucket_bits=48, tie_cols=("key",))

    def sums(batches):
        rng = np.random.default_rng(seed)
        waves = rng.normal(scale=np.sqrt(2 / len(features)), size=(len(features), FREQUENCIES))
        actual = {k: np.zeros(2 * FREQUENCIES) for k, _, _ in windows}
        chance = {k: np.zeros((SHUFFLES, 2 * SHUFFLE_FREQUENCIES)) for k, _, _ in windows}
        for pdf in batches:
            for at in range(0, len(pdf), SLICE):
                part = pdf.iloc[at:at + SLICE]
                place = part["place"].to_numpy() - 1
                cos, sin = cos_sin(np.stack(part["x"].to_numpy()) @ waves)
                few = np.hstack([cos[:, :SHUFFLE_FREQUENCIES], sin[:, :SHUFFLE_FREQUENCIES]])
                for k, first, last in windows:
                    m = last - first
                    is_live = (place >= first) & (place < last)
                    weight = np.where(is_live, 1 / m, np.where(place < n, -1 / n, 0.0))
                    actual[k] += np.concatenate([weight @ cos, weight @ sin])
                    pooled = is_live | (place < n)
                    spot = np.where(is_live, n + place - first, place)[pooled]
                    dealt = np.where(shuffled(spot, n + m, seed + k) < m, 1 / m, -1 / n)
                    chance[k] += dealt.T @ few[pooled]
        for k, _, _ in windows:
            yield pd.DataFrame({"window": k, "deal": range(-1, SHUFFLES), "sums": [actual[k], *chance[k]]})

    # Each sum is the difference of both sides' means, so squares follow once tasks are added up.
    total = (placed.select("place", "x").mapInPandas(sums, "window int, deal int, sums array<double>")
             .select("window", "deal", F.posexplode("sums")).groupBy("window", "deal", "pos").agg(F.sum("col").alias("gap")))
    distance = total.groupBy("window", "deal").agg((2 * F.sum(F.col("gap") * F.col("gap")) / F.count("gap")).alias("mmd2"))
    found = distance.groupBy("window").agg(F.max(F.when(F.col("deal") < 0, F.col("mmd2"))).alias("mmd2"),
                                           F.percentile(F.when(F.col("deal") >= 0, F.col("mmd2")), 0.95).alias("threshold"))
    names = spark.createDataFrame([(k, ends[k], last - first) for k, first, last in windows], "window int, window_end date, live_rows long")
    return names.join(found, "window").select("window_end", "live_rows", "mmd2", "threshold",
                                              (F.col("mmd2") > F.col("threshold")).alias("drifted"))
