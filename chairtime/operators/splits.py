"""Train/test splits: by month text, by check-in date, and a seeded stratified
hold-out that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions import timeparse as tp
from chairtime.operators.common import EmptyInputError, dense_order_index
from chairtime.operators.profiles import TEST_MONTH, TRAIN_MAX_MONTH


def month_split(df: DataFrame, train_max: str = TRAIN_MAX_MONTH, test_month: str = TEST_MONTH,
                check: bool = True) -> DataFrame:
    month = F.col("appt_year_month")
    split = F.when(month <= train_max, "train").when(month == test_month, "test")
    out = df.filter((month <= train_max) | (month == test_month)).withColumn("split", split)
    if check:
        present = {r.split for r in out.select("split").distinct().collect()}
        for side in ("train", "test"):
            if side not in present:
                raise EmptyInputError(f"{side} split is empty")
    return out


def quarantine(visits: DataFrame, max_null_treatments: float = 0.02, shortest: int = 5, longest: int = 180) -> DataFrame:
    """Add ``status`` (``stored`` or ``quarantined``) and ``reason``: ``batch`` for every visit
    of a month with too many missing treatments, else ``duration`` for a booked length out of
    range. A missing length passes."""
    batches = (visits.groupBy(F.col("appt_year_month").alias("_batch"))
               .agg((F.avg(F.col("treatment").isNull().cast("double")) > max_null_treatments).alias("_bad")))
    length = F.col("scheduled_duration_min")
    reason = F.when(F.col("_bad"), "batch").when((length < shortest) | (length > longest), "duration")
    return (visits.join(batches, F.col("appt_year_month").eqNullSafe(F.col("_batch")), "left")
            .withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "stored").otherwise("quarantined"))
            .drop("_batch", "_bad"))


def chrono_split(df: DataFrame, ts_text: str = "check_in_time") -> DataFrame:
    """Older split by check-in day, any year: January-March train, 1-15 April
    validation, 16-30 April test; other days dropped."""
    ts = tp.parse_wall_clock(ts_text)
    month, day = F.month(ts), F.dayofmonth(ts)
    split = (F.when(month.between(1, 3), "train")
             .when((month == 4) & (day <= 15), "validation")
             .when((month == 4) & (day >= 16), "test"))
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def stratified_holdout(df: DataFrame, label: str, key: str, fraction: float = 0.2,
                       seed: int = 42) -> DataFrame:
    """Exactly round-half-up(fraction * n) rows of each class are 'holdout'.

    Rows are ranked inside their class by a seeded hash of the key (ties by the
    key), so the choice repeats for the same seed and does not depend on
    partitioning. The rank is built from hash buckets, not one window per class,
    so a class holding most of the rows is still ranked by many tasks.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = dense_order_index(hashed, label, "_h", "_r", bucket_bits=48, tie_cols=(key,),
                               restart_per_group=True)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed(label, "_lbl")
    n_hold = F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))
    return (ranked.join(sizes, F.col(label).eqNullSafe(F.col("_lbl")), "left")
              .withColumn("split", F.when(F.col("_r") <= n_hold, "holdout").otherwise("train"))
              .drop("_r", "_h", "_n", "_lbl"))
