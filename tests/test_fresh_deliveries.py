"""The request stream keeps, per request, what it has seen, whatever file a delivery is in."""

import os
import tempfile

from pyspark.sql import functions as F

from chairtime.operators import scoring as sc
from chairtime.plans.models import checked_once
from chairtime.sources.tables import SCHEMAS, read_table
from chairtime.streaming.scoring import fresh_deliveries


def test_earliest_deliveries_and_each_rejection_once(spark, data_dir):
    table = read_table(spark, os.path.join(data_dir, "sf0.001"), "predict_requests")
    folder = tempfile.mkdtemp(prefix="chairtime-requests-")
    for part in table.orderBy(table["received_at"].desc()).repartition(3, "received_at").randomSplit([1.0, 1.0], seed=2):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    found = []
    for _ in range(2):  # the second start finds nothing new
        source = spark.readStream.schema(SCHEMAS["predict_requests"]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
        query = fresh_deliveries(source).writeStream.foreachBatch(lambda batch, _: found.extend(batch.collect())) \
            .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
        query.awaitTermination()
    checked = sc.validate_requests(table).select("request_id", "received_at", "valid").collect()
    rejected = {(r.request_id, r.received_at) for r in checked if not r.valid}
    earliest = {}
    for r in sorted((r for r in checked if r.valid), key=lambda r: r.received_at, reverse=True):
        earliest[r.request_id] = r.received_at
    times = [(r.request_id, r.received_at) for r in found]
    assert len(times) == len(set(times)) and rejected <= set(times)
    kept = {}
    for request, at in sorted(set(times) - rejected, reverse=True):
        kept[request] = at
    assert kept == earliest


def test_what_was_seen_is_kept_without_a_python_call_per_request(spark, data_dir):
    source = spark.readStream.schema(SCHEMAS["predict_requests"]).parquet(os.path.join(data_dir, "sf0.001", "predict_requests.parquet"))
    assert "Pandas" not in fresh_deliveries(source)._jdf.queryExecution().analyzed().toString()


def test_bodies_are_parsed_once_while_in_use(spark):
    # Requests made up for this test.
    good = '{"treatmentSymptoms": "scaling", "clinicId": "C1", "totalAmount": 900, "selectedDateTime": "2025-07-11T08:30:00"}'
    deliveries = spark.createDataFrame([("a", 2, good), ("a", 1, good), ("b", 1, "{}"), ("c", 1, None), ("c", 3, good)], "request_id string, at int, body string")
    deliveries = deliveries.select("request_id", F.timestamp_seconds("at").alias("received_at"), "body").repartition(3)
    with checked_once(deliveries) as (validated, rows):
        rejected = validated.filter(~F.col("valid"))
        assert rejected._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
        assert sorted((r.request_id, r.reason) for r in rejected.collect()) == [("b", "blank_treatment"), ("c", "malformed_json")]
        assert sorted((r.request_id, r.at) for r in rows.select("request_id", F.unix_seconds("received_at").alias("at")).collect()) == [("a", 1), ("c", 3)]
    assert not validated.is_cached and not rows.is_cached
