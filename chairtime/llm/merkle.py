"""Merkle manifest of a table: one tree per group of rows, and one over their roots.

Every three consecutive nodes have one parent. Conditional aggregates spread a parent's
children into one column per slot: all columns joined are what the parent hashes, and
all but a child's own are the siblings in its proof. Groups are numbered and folded in
pieces, so a group may hold most of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.llm.running_totals import running_totals, same_key
from chairtime.session import run_dir

FANOUT = 3
SLOTS = [f"slot{i}" for i in range(FANOUT)]


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in hex. Null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as ``<bytes>:<text>``, or ``-`` for null."""
    text = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def _alone() -> Column:
    """Whether a run holds the only node of its tree, which is then its root already."""
    return (F.col("run") == 0) & F.col(SLOTS[1]).isNull()


def _climb(nodes: DataFrame, keys: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Runs of children of each level, and the roots. ``nodes`` are ``*keys, at, node``."""
    spark, folder = nodes.sparkSession, run_dir(nodes.sparkSession, "merkle")
    last, levels = nodes.agg(F.max("at")).first()[0] or 0, []
    while last:
        children = [F.max(F.when(F.col("at") % FANOUT == i, F.col("node"))).alias(slot) for i, slot in enumerate(SLOTS)]
        nodes.groupBy(*keys, F.expr(f"at div {FANOUT}").alias("run")).agg(*children).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        joined = digest(*[F.col(slot).digest for slot in SLOTS])
        parent = F.when(_alone(), F.col(SLOTS[0]).digest).otherwise(joined)
        nodes = levels[-1].select(*keys, F.col("run").alias("at"), F.struct(parent.alias("digest")).alias("node"))
        last //= FANOUT
    return levels, nodes


def _descend(levels: list[DataFrame], roots: DataFrame, keys: list[str]) -> DataFrame:
    """Every node of the lowest level with its proof. ``roots`` are ``*keys, at, node, proof``
    and columns that pass on to all nodes below."""
    passed = [c for c in roots.columns if c not in (*keys, "at", "node", "proof")]
    nodes = roots
    for runs in reversed(levels):
        above = nodes.drop("node")
        joined = runs.join(above, same_key(runs, above, keys) & (runs["run"] == above["at"]))
        children = []
        for i, slot in enumerate(SLOTS):
            before, after = ([F.col(s).digest for s in part] for part in (SLOTS[:i], SLOTS[i + 1:]))
            step = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
            proof = F.when(_alone(), F.col("proof")).otherwise(F.concat(F.array(step), F.col("proof")))
            child = F.struct((F.col("run") * FANOUT + i).alias("at"), F.col(slot).alias("node"), proof.alias("proof"))
            children.append(F.when(F.col(slot).isNotNull(), child))
        nodes = joined.select(*[runs[k] for k in keys], *passed, F.inline(F.array_compact(F.array(*children))))
    return nodes


def prove(rows: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: for each level from the leaf up, the
    digests of the siblings ``before`` and ``after``, joined.

    ``leaf`` holds each row's digest. Rows with one value of ``tree`` (null is one, and comes
    first) make a tree in the order of ``order``, then of their digests; repeated rows are
    leaves of their own. All columns travel along, so select only those that are needed.
    A table without rows gives none.
    """
    packed = rows.select(F.col(tree).alias("tree"), F.col(order).alias("place"), F.struct(
        F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")).alias("node"))
    packed = packed.withColumn("tie", F.col("node.digest"))
    placed = running_totals(packed, ["tree"], ["place", "tie"], {"at": F.lit(1)})
    levels, subroots = _climb(placed.select("tree", F.col("at") - 1, "node").toDF("tree", "at", "node"), ["tree"])
    tops = subroots.select("tree", F.struct(F.col("node.digest").alias("digest"), F.col("tree").alias("tree"),
                                            F.col("node").alias("top")).alias("node"))
    placed = running_totals(tops, [], ["tree"], {"at": F.lit(1)})
    upper, root = _climb(placed.select((F.col("at") - 1).alias("at"), "node"), [])
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    tops = _descend(upper, root.select("at", "node", no_proof.alias("proof"), F.col("node.digest").alias("root")), [])
    below = tops.select(F.col("node.tree").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node.top").alias("node"),
                        "proof", F.col("node.digest").alias("subroot"), "root")
    proven = _descend(levels, below, ["tree"])
    return proven.select(*[F.col("node.row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")],
                         "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step.before, node, step.after))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""))
