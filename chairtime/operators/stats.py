"""Descriptive aggregates: feature statistics, top values, class shares, column
summaries and label correlation. Each runs as one wide aggregate (or one
``unpivot``) rather than a pass per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = 500  # of a span of values in one pass over them


def feature_stats(matrix: DataFrame, features, unknown_code: F.Column | int | None = None) -> DataFrame:
    """(feature, stat, value): null_rate and mean per feature, plus the
    unknown-class and -1 hour-bucket rates."""
    n = F.count(F.lit(1))
    aggs = []
    for f in features:
        aggs.append(F.coalesce(F.try_divide(F.count_if(F.col(f).isNull()).cast("double"), n), F.lit(0.0))
                    .alias(f"{f}|null_rate"))
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"{f}|mean"))
    if unknown_code is not None:
        code = unknown_code if isinstance(unknown_code, F.Column) else F.lit(unknown_code)
        aggs.append(F.coalesce(F.try_divide(F.count_if(F.col("treatment_class") == code).cast("double"), n),
                               F.lit(0.0)).alias("treatment_class|unknown_rate"))
    aggs.append(F.coalesce(F.try_divide(F.count_if(F.col("appt_hour_bucket") == -1).cast("double"), n),
                           F.lit(0.0)).alias("appt_hour_bucket|minus_one_rate"))
    wide = matrix.agg(*aggs)
    long = wide.unpivot([], [c for c in wide.columns], "name", "value")
    parts = F.split(F.col("name"), r"\|")
    return long.select(parts[0].alias("feature"), parts[1].alias("stat"), F.col("value").cast("double"))


def top_values(df: DataFrame, cols, k: int = 5) -> DataFrame:
    long = df.select(*[F.col(c).cast("string") for c in cols]).unpivot([], list(cols), "column_name", "value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("column_name", "rank", "value", "count"))


def class_distribution(df: DataFrame, label: str, by=()) -> DataFrame:
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*by)) if by else F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def values_at(long: DataFrame, wanted: dict[str, set[int]], parts: int = SPLITS) -> dict[tuple[str, int], float]:
    """The value at each wanted place (from 0) of each column's ascending values, exactly.

    ``long`` holds ``column_name`` and a value ``v`` without nulls. Each pass cuts the span
    of values that a place must lie in at approximate quantiles, counts what lies on and
    between the cuts, and goes on in the part that holds the place. A pass shrinks a span
    about ``parts`` times, and no task ever holds more than the cuts and counts.
    """
    found: dict[tuple[str, int], float] = {}
    spans = {(column, None, None, 0): places for column, places in wanted.items() if places}
    while spans:
        open_spans = F.broadcast(long.sparkSession.createDataFrame(
            [(n, *span[:3]) for n, span in enumerate(spans)], "span int, _column string, low double, high double"))
        v = F.col("v")
        inside = long.join(open_spans, (F.col("column_name") == F.col("_column"))
                           & F.coalesce(v >= F.col("low"), F.lit(True)) & F.coalesce(v <= F.col("high"), F.lit(True)))
        cuts = inside.groupBy("span").agg(F.array_distinct(F.percentile_approx(
            v, F.array(*[F.lit(k / parts) for k in range(parts + 1)]), F.lit(10 * parts))).alias("cuts"))
        # An odd number is a place between two cuts, an even one a cut itself.
        below = F.expr("aggregate(cuts, 0, (n, c) -> n + IF(c < v, 2, IF(c = v, 1, 0)))")
        counted = (inside.join(F.broadcast(cuts), "span").groupBy("span", below.alias("part"))
                   .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"),
                        (F.min(v) == F.max(v)).alias("single")).orderBy("span", "part").collect())
        narrower: dict[tuple, set[int]] = {}
        for n, ((column, _, _, before), places) in enumerate(spans.items()):
            for part in (r for r in counted if r.span == n):
                here = {p for p in places if before <= p < before + part.n}
                if part.single:
                    found |= {(column, p): part.low for p in here}
                elif here:
                    narrower[column, part.low, part.high, before] = here
                before += part.n
        spans = narrower
    return found


def column_summary(df: DataFrame, cols) -> DataFrame:
    """count, nulls, mean, sample std, min, exact quartiles (linear), max per column."""
    long = df.select(*[F.col(c).cast("double") for c in cols]).unpivot([], list(cols), "column_name", "v")
    v = F.col("v")
    summary = long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.count_if(v.isNull()).alias("nulls"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    counts = {r.column_name: r["count"] for r in summary.select("column_name", "count").collect()}
    # Quartile k of n values lies at place k * (n - 1) / 4, between two neighbours unless that is whole.
    places = {c: [divmod(k * (n - 1), 4) for k in (1, 2, 3)] for c, n in counts.items() if n}
    values = values_at(long.filter(v.isNotNull()), {c: {p + up for p, rest in at for up in (0, rest > 0)} for c, at in places.items()})
    quartiles = df.sparkSession.createDataFrame(
        [(c, *[values[c, p] + ((values[c, p + 1] - values[c, p]) * rest / 4 if rest else 0.0) for p, rest in at])
         for c, at in places.items()], "column_name string, p25 double, p50 double, p75 double")
    return summary.join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", "count", "nulls", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        "p25", "p50", "p75", "max")


def label_correlation(df: DataFrame, features, label: str) -> DataFrame:
    """Pearson correlation of each feature with ``label`` over rows where both are
    non-null; null for a constant side or fewer than 2 rows; ranked by |corr|."""
    y = F.col(label).cast("double")
    long = df.select(y.alias("_y"), *[F.col(f).cast("double") for f in features]).unpivot(
        ["_y"], list(features), "feature", "_x").filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    x, yy = F.col("_x"), F.col("_y")
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp(x, yy).alias("cov"),
        F.stddev_samp(x).alias("sx"), F.stddev_samp(yy).alias("sy"))
    corr = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    base = F.broadcast(df.sparkSession.createDataFrame([(f,) for f in features], "feature string"))
    out = base.join(stats.withColumn("corr", corr).select("feature", "corr"), "feature", "left")
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("feature"))
    return out.withColumn("abs_rank", F.row_number().over(w).cast("int"))
