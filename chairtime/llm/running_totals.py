"""Running totals over groups of any size, dealt over ranges of their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairtime.session import run_dir


def same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on equal ``keys``, where null equals null."""
    matched = F.lit(True)
    for key in keys:
        matched &= left[key].eqNullSafe(right[key])
    return matched


def running_totals(df: DataFrame, group: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``df`` with, for each entry of ``totals``, the sum of its value over the rows of the
    group up to and with this one. Nulls come first and count as a group of their own.

    Rows are written in ranges of group and order. Sums within a range are added to those
    of the group's earlier ranges, so no task needs a whole group. Rows equal in both may
    take each other's sums.
    """
    spark = df.sparkSession
    path = run_dir(spark, "totals")
    ranged = df.withColumns({f"_{name}": value for name, value in totals.items()}).repartitionByRange(*group, *order)
    ranged.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", *group).agg(*[F.sum(f"_{name}").alias(name) for name in totals])
    offsets = sums.select("_range", *group, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in totals])
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(f"_{name}").over(within).alias(f"_sum_{name}") for name in totals])
    joined = local.join(offsets, same_key(local, offsets, ["_range", *group]))
    return joined.select(*[local[c] for c in df.columns], *[(local[f"_sum_{name}"] + offsets[name]).alias(name) for name in totals])
