"""Each stream, fed the table as several files and restarted midway, equals its
batch twin."""

import os
import tempfile

import pytest
from pyspark.sql import types as T
from chairtime.plans import monitoring as mo
from chairtime.sources.tables import SCHEMAS
from chairtime.streaming import outcomes as so
from tests.compare import assert_same


def test_outcome_stream_equals_batch_after_restart(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    src = tempfile.mkdtemp(prefix="chairtime-src-")
    for name in ("prediction_log",):
        os.symlink(f"{root}/{name}.parquet", f"{src}/{name}.parquet")
    df = spark.read.schema(SCHEMAS["outcome_events"]).parquet(f"{root}/outcome_events.parquet").orderBy("arrival_seq")
    target = f"{src}/outcome_events.parquet"
    rows = df.collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], SCHEMAS["outcome_events"]).write.parquet(target)
    out = tempfile.mkdtemp(prefix="chairtime-out-")
    so.start(spark, src, out)
    # second delivery: the rest plus a resend of already-seen reports
    spark.createDataFrame(rows[half:] + rows[:10], SCHEMAS["outcome_events"]).write.mode("append").parquet(target)
    so.start(spark, src, out)
    streamed = so.stream_outcomes(spark, src, out).toPandas()
    batch = mo.record_outcomes(spark, root).toPandas()
    assert_same(streamed, batch, list(batch.columns))


def test_score_stream_equals_batch_after_restart(spark, data_dir):
    from chairtime.plans import models as md
    from chairtime.streaming import scoring as ss
    root = f"{data_dir}/sf0.01"
    src = tempfile.mkdtemp(prefix="chairtime-src-")
    for name in ("visit_records", "treatment_aliases"):
        os.symlink(f"{root}/{name}.parquet", f"{src}/{name}.parquet")
    req = spark.read.schema(SCHEMAS["predict_requests"]).parquet(f"{root}/predict_requests.parquet")
    rows = req.orderBy("request_id", "received_at").collect()
    half = len(rows) // 2
    target = f"{src}/predict_requests.parquet"
    spark.createDataFrame(rows[:half], SCHEMAS["predict_requests"]).write.parquet(target)
    out = tempfile.mkdtemp(prefix="chairtime-out-")
    ss.start(spark, src, out)
    # later files: the rest, plus copies of early requests delivered again
    spark.createDataFrame(rows[half:] + rows[:20], SCHEMAS["predict_requests"]).write.mode("append").parquet(target)
    ss.start(spark, src, out)
    streamed = ss.resolved_log(spark, f"{out}/prediction_log")
    batch = md.score_requests(spark, root)
    cols = ["request_id", "request_ts", "predicted_slot", "confidence", "time_of_day", "tooth_count",
            "features_json", "model_version"]
    assert_same(streamed.select(*cols).toPandas(), batch.select(*cols).toPandas(), cols)
