"""Small helpers shared by operators: dense ordering, keys for joins, errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EmptyInputError(ValueError):
    """Raised when a required input or split is missing or empty."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty")
    return df


def dense_order_index(df: DataFrame, group_col: str, order_col: str, name: str,
                      bucket_bits: int = 16, tie_cols=(), restart_per_group: bool = False) -> DataFrame:
    """Add ``name`` = 1-based position of each row in (group_col, order_col,
    tie_cols) order: dense and gap-free over the whole table, or restarting at 1
    in each group when ``restart_per_group``.

    A single global window would pull every row into one task. Instead rows are
    cut into (group, order_col >> bucket_bits) buckets, so even a group that holds
    a third of the table is spread over many window partitions. Bucket sizes come
    from a partial aggregate, become offsets through a running sum over the small
    bucket table, and are joined back.
    """
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    tagged = df.withColumn("_bucket", bucket)
    running = (Window.partitionBy(group_col) if restart_per_group else Window)
    running = running.orderBy(group_col, "_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = (tagged.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_offset", F.sum("_n").over(running) - F.col("_n"))
             .drop("_n"))
    local = F.row_number().over(Window.partitionBy(group_col, "_bucket").orderBy(order_col, *tie_cols))
    return (tagged.withColumn("_local", local)
            .join(sizes.withColumnRenamed(group_col, "_size_group").withColumnRenamed("_bucket", "_size_bucket"),
                  [F.col(group_col).eqNullSafe(F.col("_size_group")), F.col("_bucket") == F.col("_size_bucket")],
                  "left")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset", "_size_group", "_size_bucket"))


def spread_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name`` = ``key``, or for a null key a deterministic per-row value that
    matches no other value. Rows without a key (about half the visits have no dentist)
    then spread over the shuffle instead of all hashing to one partition."""
    hashable = [f.name for f in df.schema.fields
                if not isinstance(f.dataType, (T.MapType, T.VariantType, T.BinaryType))]
    filler = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in hashable]).cast("string"))
    return df.withColumn(name, F.coalesce(F.col(key), filler))


def same_value_set(c) -> F.Column:
    """Aggregate: true when all values of ``c`` in the group are equal, null and
    NaN each counting as a value of their own."""
    col = F.col(c) if isinstance(c, str) else c
    nulls = F.count(F.lit(1)) - F.count(col)
    mixed_null = (nulls > 0) & (F.count(col) > 0)
    return ~(mixed_null | F.coalesce(F.min(col) != F.max(col), F.lit(False)))
