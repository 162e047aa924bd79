"""Continuous scoring of prediction requests into the prediction log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairtime.plans import feature_store as fs
from chairtime.plans import models as md
from chairtime.session import attempt_name, run_dir
from chairtime.streaming.common import BATCH_COL, read_batches, run, stream_table, write_batch

LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("request_ts", T.TimestampType()),
    T.StructField("predicted_slot", T.IntegerType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())), T.StructField("confidence", T.DoubleType()),
    T.StructField("time_of_day", T.StringType()), T.StructField("tooth_count", T.IntegerType()),
    T.StructField("features_json", T.StringType()), T.StructField("model_version", T.StringType()),
])


def resolved_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log as one row per request id: the earliest delivery's row."""
    rows = read_batches(spark, log_path, T.StructType(list(LOG_SCHEMA.fields)))
    latest = rows.groupBy("request_id").agg(F.min_by(F.struct(*LOG_SCHEMA.fieldNames()), "request_ts").alias("_r"))
    return latest.select("_r.*")


def fresh_deliveries(requests: DataFrame) -> DataFrame:
    """Of a stream of deliveries, those not seen yet, whatever file they are in. Only the request
    id and time of a delivery are kept as state, so no batch reads the log."""
    return requests.dropDuplicates(["request_id", "received_at"])


def start(spark: SparkSession, root: str, out_dir: str, service: bool = False, source: DataFrame | None = None,
          after_batch: Callable[[int], None] | None = None):
    """Score a stream of requests (``predict_requests`` under ``root`` unless a ``source`` is
    given) into ``out_dir``/prediction_log.

    The model, dictionary and profiles are fixed when the stream starts (written once, read
    per batch). Each batch quarantines its invalid deliveries and scores the earliest valid one
    of each request; :func:`resolved_log` chooses between batches. ``after_batch`` is told
    each batch's number once its results are written; if it raises, the stream ends and the
    next start repeats that batch.
    """
    model, _, name = md.adopted_model(spark, root)
    doctor, clinic = fs.train_profiles(spark, root)
    static = f"{out_dir}/static/{attempt_name()}"
    doctor.write.mode("errorifexists").parquet(f"{static}/doctor")
    clinic.write.mode("errorifexists").parquet(f"{static}/clinic")

    def process(batch: DataFrame, batch_id: int) -> None:
        with md.checked_once(batch) as (validated, rows):  # the state is read and changed once, too
            write_batch(validated.filter(~F.col("valid")).select("request_id", "received_at", "body", "reason"),
                        f"{out_dir}/quarantine", batch_id)
            profiles = (spark.read.parquet(f"{static}/{kind}") for kind in ("doctor", "clinic"))
            scored = md.score_rows(rows, *profiles, fs.aliases(spark, root), model, name)
            write_batch(scored, f"{out_dir}/prediction_log", batch_id)
        if after_batch:
            after_batch(batch_id)

    source = stream_table(spark, root, "predict_requests") if source is None else source
    return run(fresh_deliveries(source).writeStream.foreachBatch(process), f"{out_dir}/checkpoint", service)


def stream_score_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_score")
    start(spark, root, out_dir)
    return resolved_log(spark, f"{out_dir}/prediction_log").drop(BATCH_COL)
