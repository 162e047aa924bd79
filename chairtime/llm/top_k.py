"""Exact top-k search by inner product over an impact-ordered index.

The components of the searched vectors are postings, kept in segments of like
impact (size of the component, by powers of two). Segments are processed from high
impact to low, all queries of a block at once. The part of a vector that is still
unread bounds what it can add to any score; a query stops when that proves that
only a few vectors can be among its k best, and these are rescored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.llm.vectors import matrix, usable

BLOCK_ROWS, BLOCK_QUERIES = 8192, 256


class ImpactIndex:
    """Postings of integer vectors (rows of ``x``) in segments of falling impact."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        impact = np.frexp(np.abs(x))[1]
        # impacts of one dimension sit in one column, so a segment meets a block of queries in one product
        self.segments = [np.where(impact == level, x, 0.0) for level in np.unique(impact[x != 0])[::-1]]
        unread, left = np.square(x).sum(axis=1), []
        for segment in self.segments:
            unread = unread - np.square(segment).sum(axis=1)
            left.append(np.sqrt(np.maximum(unread, 0)))
        self.unread = left

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions and exact scores of its ``k`` best rows (fewer if
        there are fewer), ties to the smaller id. A query's own id is not among them."""
        found: list = [None] * len(queries)
        active, norms = np.arange(len(queries)), np.linalg.norm(queries, axis=1)
        partial = np.where(self.ids[:, None] == query_ids, -np.inf, 0.0)
        last = len(self.segments) - 1
        for at, segment in enumerate(self.segments or [np.zeros_like(self.x)]):
            partial += segment @ queries[active].T
            slack = np.outer(self.unread[at], norms[active]) if at < last else np.zeros((1, 1))
            kth = max(len(self.ids) - k, 0)
            least = np.partition(partial - slack, kth, axis=0)[kth]
            possible = (partial + slack >= least - 1e-6 * np.abs(least)) & np.isfinite(partial)
            done = (possible.sum(axis=0) <= max(len(self.ids) // 32, 4 * k)) | (at >= last)
            for column in np.flatnonzero(done):
                query, rows = active[column], np.flatnonzero(possible[:, column])
                scores = self.x[rows].astype(np.int64) @ queries[query].astype(np.int64)
                best = np.lexsort((self.ids[rows], -scores))[:k]
                found[query] = rows[best], scores[best]
            active, partial = active[~done], partial[:, ~done]
            if not len(active):
                break
        return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, <id_col>, score``: the ``k`` rows of ``vectors`` with the highest
    integer inner product with each row of ``queries``, without rows of the query's own id.

    Components become ``floor(scale * x)``; scores are exact while these stay below 2 ** 24.
    Equal scores rank by the smaller id. Vectors that are null, empty or hold null or
    non-finite components, and rows without an id, take no part. Shorter vectors are
    filled up with zeros. Every block of rows meets every block of queries once.
    """
    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
        return rows.filter(usable(F.col("v")) & F.col("id").isNotNull())

    rows, asked = clean(vectors), clean(queries)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    want = asked.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(size.width or 1, want.width or 1)
    n_rows, n_queries = max(1, math.ceil(size.n / BLOCK_ROWS)), max(1, math.ceil(want.n / BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select(F.pmod(F.hash("id"), F.lit(n_rows)).alias("row"), each(n_queries).alias("col"), "id", "v")
    asked = asked.select(each(n_rows).alias("row"), F.pmod(F.hash("id"), F.lit(n_queries)).alias("col"),
                         F.col("id").alias("query_id"), F.col("v").alias("q"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(rows) and len(asked):
            ids, query_ids = rows["id"].to_numpy(), asked["query_id"].to_numpy()
            index = ImpactIndex(ids, np.floor(scale * matrix(rows["v"], width)))
            best = index.search(query_ids, np.floor(scale * matrix(asked["q"], width)), k)
            out += [(np.full(len(at), query), ids[at], scores) for query, (at, scores) in zip(query_ids, best, strict=True)]
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    keys = ["row", "col"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
