"""Continuous intake of outcome reports; the labelled log is resolved on read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairtime.operators import scoring as sc
from chairtime.plans import monitoring as mo
from chairtime.session import run_dir
from chairtime.sources.tables import OUTCOME_EVENTS
from chairtime.streaming.common import BATCH_COL, read_batches, run, stream_table, write_batch


def received_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Every outcome ever received, once per arrival_seq (replays and resends
    of the same report collapse)."""
    rows = read_batches(spark, path, T.StructType(list(OUTCOME_EVENTS.fields)))
    return rows.drop(BATCH_COL).dropDuplicates(["arrival_seq"])


def start(spark: SparkSession, root: str, out_dir: str, service: bool = False,
          landed: Callable[[int], None] = lambda batch_id: None):
    """Land outcome reports; ``landed`` is called after each batch."""
    path = f"{out_dir}/outcomes"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        landed(batch_id)

    return run(stream_table(spark, root, "outcome_events").writeStream.foreachBatch(process),
               f"{out_dir}/checkpoint_outcomes", service)


def stream_outcomes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_outcomes")
    start(spark, root, out_dir)
    out = sc.attach_outcomes(mo.prediction_log(spark, root), received_outcomes(spark, f"{out_dir}/outcomes"))
    return out.select("id", "request_id", "predicted_slot", "model_version", "actual_duration", "completed_at",
                      F.col("outcome_count").cast("long"))
