"""The lasting log: repeated and simultaneous runs leave one row per key."""

import os
import tempfile

from chairtime.operators import scoring as sc
from chairtime.plans import models
from chairtime.sources.tables import read_table


def test_lasting_prediction_log(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="chairtime-log-")
    got = {r.request_id: r for r in models.lasting_prediction_log(spark, root, folder).collect()}
    logged = {r.request_id: r for r in read_table(spark, root, "prediction_log").collect()}
    valid = {r.request_id for r in sc.validate_requests(models.requests(spark, root)).filter("valid").collect()}
    assert set(got) == set(logged) | valid
    assert all((r.origin == "logged") == (k in logged) for k, r in got.items())
    assert all((got[k].predicted_slot, got[k].confidence, got[k].model_version) ==
               (r.predicted_slot, r.prediction_confidence, r.model_version) for k, r in logged.items())
    last = {}
    for r in sorted(read_table(spark, root, "outcome_events").collect(), key=lambda r: r.arrival_seq):
        last[r.request_id] = r.actual_duration
    assert all(r.actual_duration == last.get(k) for k, r in got.items())
    again = models.lasting_prediction_log(spark, root, folder)
    assert {r.request_id: r for r in again.collect()} == got
