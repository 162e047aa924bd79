"""Places of the elements of one long linked list, found by many tasks.

Elements lie in blocks of neighbouring ids. Within a block every chain of elements
becomes one element that knows its length, and the shorter list is dealt into blocks
again. Once a round shortens the list by little, or it fits in one block, its rest is
ranked by doubling. Then each element gets its chain's place plus its own in the chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.session import run_dir

BLOCK = 1 << 18
LINKS = "id bigint, next bigint, length bigint"


def _chains(ids: np.ndarray, after: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted ``ids``: the index of each one's chain head, the length before it in its
    chain, and whether it is the last one there."""
    at = np.minimum(np.searchsorted(ids, after), len(ids) - 1)
    inside = ids[at] == after
    head, offset = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    head[at[inside]], offset[at[inside]] = np.flatnonzero(inside), length[inside]
    while True:  # each look at the one before reaches twice as far
        further = head[head]
        if (further == head).all():
            return head, offset, ~inside
        offset, head = offset + offset[head], further


def _contract(links: DataFrame, block: int) -> DataFrame:
    """Every element with its chain: ``id, head, offset``, and in the last one of a chain
    also where it goes on (``next``) and how long it is (``length``)."""
    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            ids, after, length = (table[c].to_numpy() for c in ("id", "next", "length"))
            head, offset, last = _chains(ids, after, length)
            return pa.record_batch({"id": ids, "head": ids[head], "offset": offset, "last": last,
                                    "next": after, "length": offset + length})

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block:
                yield close()
        if held:
            yield close()

    dealt = links.repartitionByRange("id").sortWithinPartitions("id")
    return dealt.mapInArrow(contracted, "id bigint, head bigint, offset bigint, last boolean, next bigint, length bigint")


def _double(links: DataFrame, folder: str) -> DataFrame:
    """``id, place`` by doubling: each element knows the distance to one further ahead,
    and asks that one for its own."""
    spark = links.sparkSession
    total = links.agg(F.sum("length")).first()[0]
    ahead, rounds = links.select("id", "next", "length"), 0
    while not ahead.filter("next >= 0").isEmpty():
        further = ahead.select(F.col("id").alias("next"), F.col("next").alias("beyond"), F.col("length").alias("more"))
        ahead.join(further, "next", "left").select(
            "id", F.coalesce("beyond", F.lit(-1)).alias("next"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length")).write.parquet(f"{folder}/double{rounds}")
        ahead = spark.read.parquet(f"{folder}/double{rounds}")
        rounds += 1
    return ahead.select("id", (F.lit(total) - F.col("length")).alias("place"))


def list_ranks(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """``id, place`` (from 0) for the elements ``id, next`` of one list, whose last one has
    the ``next`` -1. Ids are distinct and not negative; a list without elements gives none.

    Any order of ids gives right results; lists whose neighbours have near ids take fewer rounds.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "ranks")
    links = links.select(F.col("id").cast("long"), F.col("next").cast("long"), F.lit(1).cast("long").alias("length"))
    rounds, before, left = [], None, None
    while left is None or (left > 1 and left <= before // 2):
        _contract(links, block).write.parquet(f"{folder}/{len(rounds)}")
        rounds.append(spark.read.parquet(f"{folder}/{len(rounds)}"))
        links = rounds[-1].filter("last").select(F.col("head").alias("id"), "next", "length")
        before, left = left or rounds[-1].count(), links.count()
    places = _double(links, folder)
    for chains in reversed(rounds):
        heads = places.select(F.col("id").alias("head"), "place")
        places = chains.join(heads, "head").select("id", (F.col("place") + F.col("offset")).alias("place"))
    return places
