"""Near-duplicate embeddings by an exact range join in metric space.

Unit vectors lie within a distance r of each other just when their cosine is high
enough. Every vector belongs to the cell of its nearest pivot. By the triangle
inequality, a vector can only have partners in cells whose pivot is at most 2r
further away than its own, so it visits those too, and cells are joined independently.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.llm.components import components
from chairtime.llm.vectors import matrix, usable
from chairtime.session import shared_dir

CELL_ROWS = 8192
MAX_PIVOTS = 1024
TILE_ROWS = 256


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny or huge components stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (index of the smallest member of each group) after joining a[i] with b[i]."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other rows whose cosine with it
    is at least ``cosine``, in double precision), ``component_id`` (smallest id that links
    reach) and ``kept`` (whether that is itself).

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing. Shorter vectors are filled up with zeros. Other columns are not read.

    Equal vectors are one class with a count from the start. Cells of more than
    ``CELL_ROWS`` rows are joined in blocks, and each block returns at most one row per
    vector. Where data have no near and far (random directions in many dimensions),
    vectors visit most cells, and the work is that of comparing all classes.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    good = usable(F.col("v")) & F.exists("v", lambda x: x != 0)
    classes = (rows.filter(good & F.col("id").isNotNull()).groupBy("v")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())
    total = classes.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = total.width or 1
    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(min(MAX_PIVOTS, math.ceil(total.n / CELL_ROWS))).select("v").toArrow()
    pivots = _unit(matrix(chosen["v"], width))
    reach = 2 * math.sqrt(2 - 2 * cosine) + 1e-9

    @F.arrow_udf("struct<home:int,cells:array<int>>")
    def placed(column: pa.Array) -> pa.Array:
        away = np.sqrt(np.maximum(0, 2 - 2 * _unit(matrix(pa.chunked_array([column]), width)) @ pivots.T))
        visits = away <= away.min(axis=1, keepdims=True) + reach
        ends = np.append(0, np.cumsum(visits.sum(axis=1)))
        cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visits)[1], pa.int32()))
        return pa.StructArray.from_arrays([pa.array(away.argmin(axis=1), pa.int32()), cells], ["home", "cells"])

    at = classes.withColumn("at", placed("v")).select("id", "v", "copies", "at.*").checkpoint()
    homes = at.select("id", "v", F.col("home").alias("cell"))
    guests = at.select("id", "v", "copies", F.explode("cells").alias("cell"))
    blocks = (homes.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("rows"))
              .join(guests.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("cols")), "cell"))
    blocks = F.broadcast(blocks.checkpoint())  # one row per pivot, MAX_PIVOTS at most
    row, col = F.pmod(F.hash("id"), F.col("rows")), F.pmod(F.hash("id"), F.col("cols"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    homes = homes.join(blocks, "cell").select("cell", row.alias("row"), each("cols").alias("col"), "id", "v")
    guests = guests.join(blocks, "cell").select("cell", each("rows").alias("row"), col.alias("col"), F.col("id").alias("guest"), F.col("v").alias("u"), "copies")

    def join(homes: pa.Table, guests: pa.Table) -> pa.Table:
        ids, others, copies = (t.to_numpy() for t in (homes["id"], guests["guest"], guests["copies"]))
        nodes = np.unique(np.concatenate([ids, others]))
        here, there = np.searchsorted(nodes, ids), np.searchsorted(nodes, others)
        own, far = _unit(matrix(homes["v"], width)), _unit(matrix(guests["u"], width)).T if len(others) else None
        labels, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        for k in range(0, len(ids) if len(others) else 0, TILE_ROWS):
            a, b = np.nonzero(own[k:k + TILE_ROWS] @ far >= cosine)
            a, b = a[here[a + k] != there[b]], b[here[a + k] != there[b]]
            np.add.at(links, here[a + k], copies[b])
            labels = _merge(labels, here[a + k], there[b])
        told = np.flatnonzero((links > 0) | (labels != np.arange(len(nodes))))
        return pa.table({"id": nodes[told], "links": links[told], "root": nodes[labels[told]]})

    keys = ["cell", "row", "col"]
    kind = at.schema["id"].dataType.simpleString()
    found = homes.groupBy(*keys).cogroup(guests.groupBy(*keys)).applyInArrow(join, f"id {kind}, links bigint, root {kind}").checkpoint()
    groups = components(found.filter("id != root"), "id", "root").withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "id", "left").join(groups, "id", "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")).checkpoint())
    out = rows.join(known, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
