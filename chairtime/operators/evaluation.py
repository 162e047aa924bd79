"""Classification and minute-error metrics from confusion counts.

Every metric is computed from ``groupBy(group, actual, predicted).count()``: the
row-level data is reduced once, map-side, to at most classes x classes rows per
group, and all further arithmetic runs on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL = "ALL"


def confusion(df: DataFrame, actual: str, pred: str, by=()) -> DataFrame:
    return (df.filter(F.col(actual).isNotNull() & F.col(pred).isNotNull())
            .groupBy(*by, F.col(actual).alias("_a"), F.col(pred).alias("_p"))
            .agg(F.count(F.lit(1)).alias("_n")))


def per_class(conf: DataFrame, by=()) -> DataFrame:
    """(group, class) -> tp, predicted, support, precision, recall, f1; 0 when undefined."""
    a = conf.select(*by, F.col("_a").alias("cls"), F.col("_n").alias("support"),
                    F.lit(0).cast("long").alias("predicted"),
                    F.when(F.col("_a") == F.col("_p"), F.col("_n")).otherwise(F.lit(0)).cast("long").alias("tp"))
    p = conf.select(*by, F.col("_p").alias("cls"), F.lit(0).cast("long").alias("support"),
                    F.col("_n").alias("predicted"), F.lit(0).cast("long").alias("tp"))
    c = (a.unionByName(p).groupBy(*by, "cls")
         .agg(F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("support").alias("support")))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    c = c.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return c.withColumn("f1", f1)


def metrics_from_confusion(conf: DataFrame, by=()) -> DataFrame:
    classes = per_class(conf, by).groupBy(*by).agg(
        F.avg("f1").alias("macro_f1"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"))
    totals = conf.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_a") == F.col("_p"), F.col("_n")).otherwise(0)).alias("_correct"),
        F.sum(F.abs(F.col("_p") - F.col("_a")) * F.col("_n")).alias("_abs"),
        F.sum(F.when(F.col("_p") < F.col("_a"), F.col("_n")).otherwise(0)).alias("_under"))
    if by:
        cond = [totals[c].eqNullSafe(classes[c]) for c in by]
        joined = totals.join(classes, cond, "left").select(totals["*"], "macro_f1", "weighted_f1")
    else:
        joined = totals.select("*", classes.select("macro_f1").scalar().alias("macro_f1"),
                               classes.select("weighted_f1").scalar().alias("weighted_f1"))
    rows = F.col("rows").cast("double")
    return joined.select(*by, F.col("rows").cast("long").alias("rows"),
                         (F.col("_correct") / rows).alias("accuracy"), "macro_f1", "weighted_f1",
                         (F.col("_abs") / rows).alias("mae"), (F.col("_under") / rows).alias("under_rate"))


def slot_metrics(df: DataFrame, actual: str, pred: str, by=(), with_all: bool = False,
                 all_col: str | None = None) -> DataFrame:
    """Metrics per group; with ``with_all`` an extra row with ``all_col`` = 'ALL'."""
    out = metrics_from_confusion(confusion(df, actual, pred, by), by)
    if with_all and all_col:
        overall = metrics_from_confusion(confusion(df, actual, pred)).withColumn(all_col, F.lit(ALL))
        out = out.unionByName(overall.select(*out.columns))
    return out


def class_report(df: DataFrame, actual: str, pred: str) -> DataFrame:
    c = per_class(confusion(df, actual, pred))
    rows = c.select(F.col("cls").cast("string").alias("slot"), "precision", "recall", "f1",
                    F.col("support").cast("long").alias("support"))
    macro = c.agg(F.lit("macro avg").alias("slot"), F.avg("precision").alias("precision"),
                  F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                  F.sum("support").cast("long").alias("support"))
    tot = F.sum("support")
    weighted = c.agg(F.lit("weighted avg").alias("slot"),
                     F.try_divide(F.sum(F.col("precision") * F.col("support")), tot).alias("precision"),
                     F.try_divide(F.sum(F.col("recall") * F.col("support")), tot).alias("recall"),
                     F.try_divide(F.sum(F.col("f1") * F.col("support")), tot).alias("f1"),
                     tot.cast("long").alias("support"))
    return rows.unionByName(macro).unionByName(weighted)


def regression_gate(metrics: DataFrame, version: str, baseline_f1: float, max_drop: float = 0.05) -> DataFrame:
    """One row for ``version``: passed when macro F1 >= baseline - max_drop; the new
    baseline (F1 to 4 places, MAE to 2) only when passed. No labelled rows gives
    macro F1 0, MAE null, not passed."""
    spark = metrics.sparkSession
    base = spark.range(1).select(F.lit(version).alias("version"))
    m = metrics.filter(F.col("model_version") == version)
    f1 = F.coalesce(m.select("macro_f1").scalar(), F.lit(0.0))
    mae = m.select("mae").scalar()
    out = base.select("version", f1.alias("macro_f1"), mae.alias("mae"))
    passed = F.col("macro_f1") >= F.lit(baseline_f1) - F.lit(max_drop)
    passed = passed & F.coalesce(m.select((F.col("rows") > 0)).scalar(), F.lit(False))
    return (out.withColumn("passed", passed)
            .withColumn("new_baseline_f1", F.when(F.col("passed"), F.bround("macro_f1", 4)))
            .withColumn("new_baseline_mae", F.when(F.col("passed"), F.bround("mae", 2))))


def champion_challenger(metrics: DataFrame, champion: str, challenger: str,
                        min_gain: float = 0.01, tolerance: float = 0.001, mae_gain: float = 0.1) -> DataFrame:
    """Promote when there is no labelled champion, or F1 gains >= min_gain, or F1
    holds within ``tolerance`` and MAE improves by more than ``mae_gain``."""
    spark = metrics.sparkSession

    def pick(version, col):
        return metrics.filter(F.col("model_version") == version).select(col).scalar()

    out = spark.range(1).select(
        F.coalesce(pick(champion, "macro_f1"), F.lit(0.0)).alias("champion_f1"),
        pick(champion, "mae").alias("champion_mae"),
        F.coalesce(pick(challenger, "macro_f1"), F.lit(0.0)).alias("challenger_f1"),
        pick(challenger, "mae").alias("challenger_mae"),
        pick(champion, "rows").alias("_champion_rows"))
    inf = F.lit(float("inf"))
    gain = F.coalesce(F.col("champion_mae"), inf) - F.coalesce(F.col("challenger_mae"), inf)
    out = (out.withColumn("delta_f1", F.col("challenger_f1") - F.col("champion_f1"))
              .withColumn("mae_gain", F.when(F.col("champion_mae").isNotNull() & F.col("challenger_mae").isNotNull(),
                                             F.col("champion_mae") - F.col("challenger_mae")))
              .withColumn("_gain", gain))
    promote = (F.coalesce(F.col("_champion_rows"), F.lit(0)) == 0) | (F.col("delta_f1") >= min_gain) | (
        (F.col("delta_f1") >= -tolerance) & F.coalesce(F.col("_gain") > mae_gain, F.lit(False)))
    return out.withColumn("promote", promote).drop("_gain", "_champion_rows")
