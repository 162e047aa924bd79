"""Trie of shared conversation prefixes, to see what storing each prefix once would save.

A node is a sequence of first turns. The tour around the trie enters and leaves every
node; ranked as a linked list, it turns each subtree into an interval, whose leaves and
savings are the difference of two running totals. Neither a long conversation nor a
prefix that most conversations share is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.llm.list_ranks import list_ranks
from chairtime.llm.running_totals import running_totals
from chairtime.session import run_dir

MARKS = [f"mark{i}" for i in range(4)]
NAME = ["depth", *MARKS]  # what tells nodes apart


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text``: turns numbered from 1 in the order of ``turn`` (null
    first), then role and text. Null roles and texts become empty; repeated rows are turns
    of their own; rows without a conversation are left out."""
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    numbered = running_totals(turns, ["conv_id"], ["turn", "role", "text"], {"depth": F.lit(1)})
    return numbered.select("conv_id", "depth", "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the name of the node that it leads to, and of that node's parent. A
    name is the depth and the sum of a 128-bit hash of each turn and its place, in four parts."""
    text = F.concat_ws(":", "depth", F.octet_length("role"), "role", "text")
    turns = turns.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), F.md5(text).alias("hash"))
    part = {m: F.conv(F.substring("hash", 8 * i + 1, 8), 16, 10).cast("long") for i, m in enumerate(MARKS)}
    named = running_totals(turns, ["conv_id"], ["depth"], part)
    parent = F.struct((F.col("depth") - 1).alias("depth"), *[(F.col(m) - part[m]).alias(m) for m in MARKS])
    return named.select("conv_id", *NAME, "bytes", parent.alias("parent"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids, ascending and joined by commas, of the conversations
    that end there. Ids stream through the hash, so their number does not matter."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            names = list(zip(*(batch[c].to_pylist() for c in NAME), strict=True))
            ids, start, done = pc.cast(batch["conv_id"], pa.string()), 0, []
            while start < len(names):
                end = start + 1
                while end < len(names) and names[end] == names[start]:
                    end += 1
                if names[start] != name:
                    if state:
                        done.append((*name, state.hexdigest()))
                    name, state = names[start], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(ids[start:end].to_pylist()).encode())
                start = end
            if done:
                yield pa.record_batch(list(map(pa.array, zip(*done, strict=True))), [*NAME, "ends_sha256"])
        if state:
            yield pa.record_batch([[v] for v in (*name, state.hexdigest())], [*NAME, "ends_sha256"])

    dealt = ends.repartition(*NAME).sortWithinPartitions(*NAME, "conv_id")
    return dealt.mapInArrow(hashed, ", ".join(f"{c} bigint" for c in NAME) + ", ends_sha256 string")


def _nodes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """All nodes: name, ``parent``, ``conv_id``, ``n_convs``, ``bytes``, ``ends_sha256``, and
    an ``id`` that grows with the conversation and the depth."""
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "trie")
    _prefixes(turns).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    root_name = [F.lit(0).cast("long").alias(c) for c in NAME]
    members = prefixes.unionByName(ids.select("conv_id", *root_name, F.lit(0).cast("long").alias("bytes")), allowMissingColumns=True)
    nodes = members.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                       F.max("bytes").alias("bytes"), F.max("parent").alias("parent"))
    ends = members.groupBy("conv_id").agg(F.max(F.struct(*NAME)).alias("name")).select("conv_id", "name.*")
    nodes = nodes.join(_id_digests(ends), NAME, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    ordered = nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    ordered.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/nodes")
    return spark.read.parquet(f"{folder}/nodes")


def _families(nodes: DataFrame) -> DataFrame:
    """Every node but the root: ``id, parent_id, parent_conv_id`` and its ``rank`` among the
    parent's children. A parent heads its children, and running totals carry its values to
    them, so that a node with very many children needs no join."""
    heads = nodes.select(F.struct(*NAME).alias("family"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("order"),
                         F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"), F.lit(0).alias("child"))
    children = nodes.filter("depth > 0").select(F.col("parent").alias("family"), "id", F.col("id").alias("order"),
                                                F.lit(0).alias("parent_id"), F.lit(0).alias("parent_conv_id"), F.lit(1).alias("child"))
    both = heads.unionByName(children).select("family.*", "*").drop("family").withColumnsRenamed(
        {"parent_id": "own_id", "parent_conv_id": "own_conv_id"})
    carried = running_totals(both, NAME, ["order"], {
        "parent_id": F.col("own_id"), "parent_conv_id": F.col("own_conv_id"), "rank": F.col("child")})
    return carried.filter("child = 1").select("id", "parent_id", "parent_conv_id", "rank")


def _tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """The tour as a linked list: a node is entered by arc ``2 * id`` and left by the next number."""
    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    siblings = families.select("parent_id", (F.col("rank") - 1).alias("rank"), F.col("id").alias("sibling"))
    exits = families.join(siblings, ["parent_id", "rank"], "left").select(
        leave("id").alias("id"), F.coalesce(enter("sibling"), leave("parent_id")).alias("next"))
    first = families.filter("rank = 1").select(enter("parent_id").alias("id"), enter("id").alias("next"))
    childless = nodes.filter("n_children = 0").select(enter("id").alias("id"), leave("id").alias("next"))
    root = nodes.filter("depth = 0").select(leave("id").alias("id"), F.lit(-1).alias("next"))
    return reduce(DataFrame.unionByName, [exits, first, childless, root])


def prefix_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` are numbered from 1 without gaps (see ``number_turns``); ``ids`` holds the
    ``conv_id`` of every conversation once, also of those without turns. Without any
    conversation there is no row. Columns, for the conversations that begin with the sequence:

    - ``conv_id``: the smallest one; ``parent_conv_id``: that of the node above (null: root)
    - ``depth``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes below, or this one, without children)
    - ``saved_tokens``: bytes of turns here and below that need no second copy
    - ``ends_sha256``: digest of the ids of those that have no further turn
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "tour")
    nodes = _nodes(turns, ids)
    _families(nodes).write.parquet(f"{folder}/families")
    families = spark.read.parquet(f"{folder}/families")
    counts = families.groupBy(F.col("parent_id").alias("id")).agg(F.count("*").alias("n_children"))
    above = families.select("id", "parent_conv_id")
    known = nodes.join(counts, "id", "left").join(above, "id", "left").na.fill(0, ["n_children"]).drop("parent", *MARKS)
    known.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    _tour(nodes, families).write.parquet(f"{folder}/arcs")
    places = list_ranks(spark.read.parquet(f"{folder}/arcs"))
    own = nodes.select((F.col("id") * 2).alias("id"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    arcs = places.join(own, "id", "left").na.fill(0, ["leaf", "saved"])
    summed = running_totals(arcs, [], ["place"], {"leaves": F.col("leaf"), "savings": F.col("saved")})

    def within(total: str, own: str) -> Column:
        """The total when the node is left, less what it was before the node was entered."""
        return F.sum(F.when(F.col("id") % 2 == 1, F.col(total)).otherwise(F.col(own) - F.col(total)))

    subtrees = summed.groupBy(F.shiftright("id", 1).alias("id")).agg(
        within("leaves", "leaf").alias("n_leaves"), within("savings", "saved").alias("saved_tokens"))
    return nodes.join(subtrees, "id").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                             "saved_tokens", "ends_sha256")
