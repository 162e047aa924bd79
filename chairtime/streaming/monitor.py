"""Keeping the monitoring snapshot current as log rows and outcomes arrive.

Each log micro-batch is parsed once into additive partial results: feature
value counts, missing request cells, sentinel counts and predicted-slot counts,
plus a thin (id, request id, predicted slot) projection for the quality join.
A refresh sums the partials of all batches (small tables) instead of re-reading
and re-parsing the whole log, and gives the same snapshot as a full recompute:
every part is a sum, and PSI, rates and shares are taken from the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairtime.operators import drift as dr
from chairtime.operators import features as fe
from chairtime.operators import monitoring as mo
from chairtime.operators import stats as st
from chairtime.plans import feature_store as fs
from chairtime.plans import models as md
from chairtime.plans import monitoring as pm
from chairtime.session import run_dir
from chairtime.streaming import outcomes as so
from chairtime.streaming.common import BATCH_COL, read_batches, run, stream_table, write_batch

THIN = T.StructType([T.StructField("id", T.LongType()), T.StructField("request_id", T.StringType()),
                     T.StructField("predicted_slot", T.IntegerType())])
COUNTS = T.StructType([T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
                       T.StructField("n", T.LongType())])
MISSING = T.StructType([T.StructField("parsed_rows", T.LongType()), T.StructField("missing_cells", T.LongType())])
SENTINELS = T.StructType([T.StructField("live_rows", T.LongType()), T.StructField("unknown_rows", T.LongType()),
                          T.StructField("night_rows", T.LongType())])
SLOTS = T.StructType([T.StructField("predicted_slot", T.IntegerType()), T.StructField("rows", T.LongType())])


def _parts(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/{name}" for name in ("thin", "counts", "missing", "sentinels", "slots")}


def start(spark: SparkSession, root: str, out_dir: str, service: bool = False, every: str = "15 seconds"):
    """Land outcomes and fold each log batch into the partials. Every batch of either
    appends the refreshed snapshot, with its time and batch id, to its metric history:
    ``history`` for log rows and ``history_outcomes`` for outcomes."""
    parts = _parts(out_dir)
    unknown = spark.createDataFrame([(None,)], "x int").select(fs.unknown_code(spark, root)).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("id", "request_id", "predicted_slot"), parts["thin"], batch_id)
        live = dr.live_features(batch)
        write_batch(dr.value_counts(live, fe.FEATURES), parts["counts"], batch_id)
        write_batch(mo.input_missing_rate(batch).select("parsed_rows", "missing_cells"), parts["missing"], batch_id)
        write_batch(live.agg(F.count(F.lit(1)).alias("live_rows"),
                             F.count_if(F.col("treatment_class") == F.lit(unknown)).alias("unknown_rows"),
                             F.count_if(F.col("appt_hour_bucket") == -1).alias("night_rows")),
                    parts["sentinels"], batch_id)
        write_batch(batch.groupBy("predicted_slot").agg(F.count(F.lit(1)).alias("rows")), parts["slots"], batch_id)
        refresh("history", batch_id)

    def refresh(history: str, batch_id: int) -> None:
        write_batch(latest_snapshot(spark, root, out_dir).withColumn("as_of", F.current_timestamp()),
                    f"{out_dir}/{history}", batch_id)

    q_out = so.start(spark, root, out_dir, service, lambda batch_id: refresh("history_outcomes", batch_id))
    q_log = run(stream_table(spark, root, "prediction_log").writeStream.foreachBatch(process),
                f"{out_dir}/checkpoint_log", service, every)
    return q_out, q_log


def latest_snapshot(spark: SparkSession, root: str, out_dir: str, baselines: dict | None = None) -> DataFrame:
    """The snapshot over everything received so far, from the summed partials."""
    parts = _parts(out_dir)

    def summed(name, schema, by=()):
        rows = read_batches(spark, parts[name], T.StructType(list(schema.fields))).drop(BATCH_COL)
        values = [f.name for f in schema.fields if f.name not in by]
        return rows.groupBy(*by).agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(v) for v in values])

    counts = summed("counts", COUNTS, ("feature", "value"))
    drift = dr.feature_drift(pm.reference_counts(spark, root), counts)
    parsed = summed("sentinels", SENTINELS).select("live_rows").first()[0]
    drift = dr.drift_of_each(drift, fe.FEATURES if parsed else [])
    missing = summed("missing", MISSING).select(
        F.coalesce(F.try_divide(F.col("missing_cells").cast("double"), F.col("parsed_rows") * 5), F.lit(0.0))
        .alias("rate"))
    train_stats = st.feature_stats(md.train_matrix(spark, root), fe.FEATURES, fs.unknown_code(spark, root))

    def stat(feature, name):
        return F.coalesce(train_stats.filter((F.col("feature") == feature) & (F.col("stat") == name))
                          .select("value").scalar(), F.lit(0.0))

    def rate(c):
        return F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("live_rows")), F.lit(0.0))

    sentinels = summed("sentinels", SENTINELS).select(
        rate("unknown_rows").alias("live_unknown_rate"), stat("treatment_class", "unknown_rate").alias("train_unknown_rate"),
        rate("night_rows").alias("live_hour_missing_rate"),
        stat("appt_hour_bucket", "minus_one_rate").alias("train_hour_missing_rate"))
    slots = summed("slots", SLOTS, ("predicted_slot",))
    shares = slots.select("predicted_slot", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))
    thin = read_batches(spark, parts["thin"], T.StructType(list(THIN.fields))).drop(BATCH_COL).dropDuplicates(["id"])
    outcomes = so.received_outcomes(spark, f"{out_dir}/outcomes")
    return mo.monitoring_snapshot(drift, missing, sentinels, mo.live_quality(thin, outcomes),
                                  mo.log_counts(thin, outcomes), shares, baselines or pm.BASELINES)


def stream_monitoring(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_monitor")
    start(spark, root, out_dir)
    return latest_snapshot(spark, root, out_dir)
