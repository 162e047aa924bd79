"""Shards of near equal size by way of fixed virtual slots.

Every record hashes to one of some thousand slots, for ever. The bytes of each slot
are summed by Spark, and a small versioned map says which shard holds which slot.
Rebalancing edits the map, so that whole slots move and everything else stays.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
ROW_BYTES = 16


def slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and a fixed overhead per record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def slot_loads(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot in use: ``SLOTS`` entries at most."""
    sums = docs.groupBy(slot(F.col(id_col)).alias("slot")).agg(
        F.sum(record_bytes(F.col(text_col))).alias("bytes"), F.count("*").alias("n"))
    return {r.slot: (r.bytes, r.n) for r in sums.collect()}


def balance(loads: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """A new map: slots in falling size, each to the shard that is smallest so far."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for size, at in sorted(((loads.get(k, (0, 0))[0], k) for k in range(SLOTS)), key=lambda x: (-x[0], x[1])):
        total, shard = heapq.heappop(heap)
        placed[at] = shard
        heapq.heappush(heap, (total + size, shard))
    return placed


def rebalance(placed: dict[int, int], loads: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """An edited map for a new number of shards or new loads. Slots of shards that are no
    more move; others move only from shards above the mean to shards below it, while
    that narrows the gap between the two."""
    size = lambda k: loads.get(k, (0, 0))[0]
    new, totals = dict(placed), dict.fromkeys(range(shards), 0)
    for k, s in placed.items():
        if s < shards:
            totals[s] += size(k)
    for k in sorted((k for k, s in placed.items() if s >= shards), key=lambda k: (-size(k), k)):
        new[k] = min(totals, key=lambda s: (totals[s], s))
        totals[new[k]] += size(k)
    while True:
        full, low = max(totals, key=lambda s: (totals[s], -s)), min(totals, key=lambda s: (totals[s], s))
        gap = totals[full] - totals[low]
        fits = [k for k, s in new.items() if s == full and 0 < size(k) < gap]
        if not fits or gap <= 0.01 * max(1, sum(totals.values()) / shards):
            return new
        moved = min(fits, key=lambda k: (abs(gap / 2 - size(k)), k))
        new[moved] = low
        totals[full] -= size(moved)
        totals[low] += size(moved)


def save_map(spark: SparkSession, placed: dict[int, int], folder: str, version: int) -> None:
    """Store a version of the map; versions are added, never changed."""
    rows = spark.createDataFrame(sorted(placed.items()), "slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    return {r.slot: r.shard for r in spark.read.parquet(f"{folder}/version={version}").collect()}


def assign(docs: DataFrame, placed: dict[int, int], loads: dict[int, tuple[int, int]], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``virtual_slot``, ``shard`` and ``position`` (a record's place in its
    shard, gapless from 0), which replace columns of these names.

    Rows with equal ids share a slot; null is an id like others. ``loads`` must be those
    of ``docs``. Positions are counted slot by slot, so no task sorts a whole shard.
    """
    before, shards, starts = {}, [], []
    for k in range(SLOTS):
        shards.append(placed[k])
        starts.append(before.get(placed[k], 0))
        before[placed[k]] = starts[-1] + loads.get(k, (0, 0))[1]
    spark = docs.sparkSession
    table = spark.createDataFrame(list(zip(range(SLOTS), shards, starts, strict=True)), "virtual_slot int, shard int, start long")
    docs = docs.drop("virtual_slot", "shard", "position").withColumn("virtual_slot", slot(F.col(id_col)))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col)) - 1
    placed_rows = docs.withColumn("position", rank).join(F.broadcast(table), "virtual_slot")
    return placed_rows.withColumn("position", F.col("position") + F.col("start")).drop("start")
