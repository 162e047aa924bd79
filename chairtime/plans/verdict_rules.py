"""Combining monitoring signals into one retrain decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retrain_verdict(validated: DataFrame, long_under: DataFrame, metrics: DataFrame, output: DataFrame,
                    drift: DataFrame, baseline_f1: float, days: int = 7) -> DataFrame:
    """One row per signal (value, fired) plus a 'retrain' row that fires when
    any signal does."""
    latest = validated.agg(F.max("received_at")).scalar()
    recent = validated.filter(F.col("received_at") >= latest - F.make_dt_interval(days=F.lit(days)))
    invalid = recent.agg(F.avg((~F.col("valid")).cast("double"))).scalar()
    under = long_under.filter(F.col("model_version") == "ALL").select("rate").scalar()
    f1 = metrics.filter(F.col("model_version") == "ALL").select("macro_f1").scalar()
    shifted = output.agg(F.count_if("flagged").cast("double")).scalar()
    drifted = drift.agg(F.count_if(F.col("psi") > 0.25).cast("double")).scalar()
    spark = validated.sparkSession
    base = spark.range(1)
    rows = [
        ("validation_failure", "critical", F.coalesce(invalid, F.lit(0.0)), lambda v: v > 0.10),
        ("long_underestimation", "critical", under, lambda v: v > 0.30),
        ("macro_f1_drop", "high", F.lit(baseline_f1) - F.coalesce(f1, F.lit(0.0)), lambda v: v > 0.05),
        ("output_shift", "high", shifted, lambda v: v >= 2),
        ("feature_psi", "medium", drifted, lambda v: v >= 3),
    ]
    parts = []
    for name, priority, value, rule in rows:
        v = F.col("value")
        parts.append(base.select(F.lit(name).alias("signal"), F.lit(priority).alias("priority"),
                                 value.cast("double").alias("value"))
                     .withColumn("fired", F.coalesce(rule(v), F.lit(False))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.count_if("fired").cast("double").alias("value"),
                    F.bool_or("fired").alias("fired")).select(
        F.lit("retrain").alias("signal"), F.lit("decision").alias("priority"), "value", "fired")
    return out.unionByName(total)
