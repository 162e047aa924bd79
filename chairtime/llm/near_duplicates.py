"""Near-duplicate texts by SuperMinHash signatures.

A text is the set of its distinct word shingles. Every shingle gives each signature
slot a different rank, drawn from one permutation, which makes the estimate less
noisy than independent ranks; a text is done as soon as no later rank can lower a
slot. Texts that agree on a band of slots are candidates, candidates are confirmed
on their full sets, and confirmed links are joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.llm.components import components
from chairtime.llm.wordhash import mix, odd_keys, shingle_sets
from chairtime.session import run_dir

BANDS, BAND_ROWS = 32, 5
SLOTS = BANDS * BAND_ROWS
# With 160 slots an estimate is off by 0.032 (one standard deviation) at similarity
# 0.8; candidates are dropped unread only when five deviations below the threshold.
MARGIN = 0.16
# Bounds of what is compared in one piece: rows, and shingles of all its texts.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20


def _permutations() -> np.ndarray:
    """4096 fixed permutations of the slots, one slot per rank and row."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(SLOTS), (4096, 1)), axis=1).T.copy()


def super_minhash(ends: np.ndarray, shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` values per text: the smallest rank plus fraction that any of
    its shingles gives to each slot. Texts without shingles keep the largest value."""
    n = len(ends) - 1
    signature = np.full((n, SLOTS), np.iinfo(np.uint32).max, np.uint32)
    flat = signature.reshape(-1)
    rows = np.repeat(np.arange(n), np.diff(ends))
    order = (shingles & np.uint64(4095)).astype(np.int64)
    keys = odd_keys(SLOTS, seed=2)
    for rank in range(SLOTS):
        fraction = ((shingles * keys[rank]) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(flat, rows * SLOTS + permutations[rank][order], np.uint32(rank << 24) | fraction)
        open_rows = signature.max(axis=1) >= (rank + 1) << 24
        going = open_rows[rows]
        if not going.all():
            rows, order, shingles = rows[going], order[going], shingles[going]
        if not len(rows):
            break
    return signature


def signatures(text: Column, size: int) -> Column:
    """Per text: ``n_shingles``, a 128-bit ``print`` of the whole set, the ``bands``
    keys, and ``slots``, one byte per signature slot."""
    permutations = _permutations()
    weights = odd_keys(BAND_ROWS, seed=3)

    @F.arrow_udf("struct<n_shingles:bigint,print:binary,bands:array<bigint>,slots:binary>")
    def signed(column: pa.Array) -> pa.Array:
        parts = []
        for ends, shingles in shingle_sets(column, size):
            signature = super_minhash(ends, shingles, permutations)
            sums = np.zeros((2, len(shingles) + 1), np.uint64)
            np.cumsum(mix(shingles), out=sums[0, 1:])
            np.cumsum(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)), out=sums[1, 1:])
            prints = np.ascontiguousarray((sums[:, ends[1:]] - sums[:, ends[:-1]]).T)
            keys = (signature.reshape(-1, BANDS, BAND_ROWS) * weights).sum(axis=2, dtype=np.uint64)
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            low = mix(signature.astype(np.uint64)).astype(np.uint8)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(ends)), pa.array([p.tobytes() for p in prints], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1))),
                pa.array([s.tobytes() for s in low], pa.binary())], ["n_shingles", "print", "bands", "slots"]))
        kind = pa.struct([("n_shingles", pa.int64()), ("print", pa.binary()), ("bands", pa.list_(pa.int64())), ("slots", pa.binary())])
        return pa.concat_arrays([pa.array([], kind), *(p.cast(kind) for p in parts)])

    return signed(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id in its group) and ``kept`` (whether that is itself).

    Texts are linked when 100 * common shingles >= ``percent`` * all their shingles;
    groups are what links connect. Texts that are null, empty or blank have no shingles
    and stay alone. Rows repeated under one id share its group. A row with a null id is
    kept, with a null group. Other columns of ``docs`` are not read.

    Equal sets count as one from the start, so copies, however many, are never compared.
    A pair of texts exactly at 80 % is a candidate with probability 0.999997.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    docs.select("id", signatures(F.col("text"), size).alias("s")).select("id", "s.*").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    sets = signed.filter("n_shingles > 0 and id is not null")
    classes = sets.groupBy("print").agg(F.min("id").alias("class")).checkpoint()
    first = sets.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    banded = first.select("id", "n_shingles", F.explode("bands").alias("band"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n"), blocks.alias("blocks")).filter("n > 1").checkpoint()
    members = banded.join(shared, "band").checkpoint()

    docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).write.parquet(f"{folder}/candidates")
    texts = spark.read.parquet(f"{folder}/candidates")
    links = confirmed(texts, members.filter("id != hub").select("hub", "id").distinct(), size, percent).checkpoint()
    groups = components(links, "hub", "id")

    # What the first member of a band has not joined is compared across groups.
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", "blocks", F.coalesce("component", "id").alias("component"))
    split = grouped.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    rest = grouped.join(split.select("band").checkpoint(), "band").join(first.select("id", "slots").join(texts, "id"), "id")
    more = _links_across(rest, size, percent).checkpoint()
    if not more.isEmpty():
        groups = components(links.union(more), "hub", "id")

    joined = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "print", F.coalesce("component", "class").alias("component")).checkpoint()
    out = signed.join(joined, "print", "left").select(
        "id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _links_across(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(hub, id)`` between texts of one band but different groups.

    Signatures tell which pairs come near the threshold, and those are compared on their
    full sets at once, so pairs without a link leave no row. A large band is compared in
    blocks, each part with each other."""
    least = (percent / 100 - MARGIN) * SLOTS
    keys = ["band", "low", "high"]

    def links(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles[a:b] for ends, shingles in shingle_sets(rows.column("text"), size)
                for a, b in zip(ends[:-1], ends[1:], strict=True)]
        slots = np.frombuffer(b"".join(rows.column("slots").to_pylist()), np.uint8).reshape(-1, SLOTS)
        groups, parts = _numbers(rows.column("component")), rows.column("part").to_numpy()
        crossing = rows.column("low").to_numpy() != rows.column("high").to_numpy()
        starts = _starts(rows, keys)
        found: list[tuple[int, int]] = []
        for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            for k in range(start, end - 1):
                near = (slots[k + 1:end] == slots[k]).sum(axis=1) >= least
                near &= (groups[k + 1:end] != groups[k]) & ((parts[k + 1:end] != parts[k]) | ~crossing[k])
                found += [(k, other) for other in np.flatnonzero(near) + k + 1 if _similar(sets[k], sets[other], percent)]
        hubs, ids = (rows.column("id").take(pa.array([f[side] for f in found], pa.int64())) for side in (0, 1))
        return pa.RecordBatch.from_arrays([hubs, ids], ["hub", "id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            cut = int(_starts(held, keys)[-1]) if len(held) else 0  # the last group may go on
            if cut:
                yield links(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and len(held):
            yield links(held)

    parted = members.withColumn("part", F.pmod(F.hash("id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    kind = members.schema["id"].dataType.simpleString()
    return (parted.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .select(*keys, "part", "id", "component", "slots", "text")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, f"hub {kind}, id {kind}"))


def _numbers(ids: pa.Array) -> np.ndarray:
    """Numbers that are equal where ``ids``, which may be structs of numbers, are."""
    if not pa.types.is_struct(ids.type):
        return ids.to_numpy()
    return np.unique(np.rec.fromarrays([field.to_numpy() for field in ids.flatten()]), return_inverse=True)[1]


def _starts(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Numbers of the rows whose ``keys`` differ from those of the row before."""
    fresh = np.zeros(len(rows), bool)
    fresh[:1] = True
    for key in keys:
        column = rows.column(key).to_numpy()
        fresh[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(fresh)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of all their members."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b), 1):
        return False
    both = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def confirmed(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``(hub, id)`` pairs whose full shingle sets are similar enough.

    A hub's text travels once for every 64 partners, not once for each.
    """
    crowd = pairs.groupBy("hub").agg(F.ceil(F.count("*") / 64).alias("parts")).checkpoint()
    dealt = pairs.join(crowd, "hub").select("hub", "id", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    hubs = dealt.select("hub", "part").distinct().withColumn("id", F.col("hub"))
    asked = dealt.select("hub", "part", "id").union(hubs.select("hub", "part", "id")).checkpoint()
    kind = texts.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own = None, None
        for batch in batches:
            hubs, parts, ids = (batch.column(c).to_pylist() for c in ("hub", "part", "id"))
            row, out = 0, []
            for ends, shingles in shingle_sets(batch.column("text"), size):
                for a, b in zip(ends[:-1], ends[1:], strict=True):
                    if hubs[row] == ids[row]:  # sorted first within its part
                        at, own = (hubs[row], parts[row]), shingles[a:b].copy()
                    elif at == (hubs[row], parts[row]):
                        if _similar(own, shingles[a:b], percent):
                            out.append(row)
                    row += 1
            yield batch.select(["hub", "id"]).take(pa.array(out, pa.int64()))

    return (texts.join(asked, "id").repartition("hub", "part")
            .sortWithinPartitions("hub", "part", F.col("id") != F.col("hub"))
            .select("hub", "part", "id", "text").mapInArrow(compare, f"hub {kind}, id {kind}"))
