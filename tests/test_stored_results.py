"""Stored results follow their input, and only finished and accepted ones are used."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chairtime.operators import features, treatments
from chairtime.plans import models, monitoring


def copied(data_dir, folder):
    root = folder / "tables"
    root.mkdir()
    for name in ("visit_records", "treatment_aliases"):
        shutil.copyfile(f"{data_dir}/sf0.01/{name}.parquet", root / f"{name}.parquet")
    return root


def test_matrix_follows_a_table_rewritten_in_place(spark, data_dir, tmp_path):
    root = copied(data_dir, tmp_path)
    before = models.matrices(spark, str(root)).count()
    table = pq.read_table(root / "visit_records.parquet")
    pq.write_table(table.slice(0, len(table) // 2), root / "visit_records.parquet")
    after = models.matrices(spark, str(root)).count()
    assert 0 < after < 0.7 * before


def test_model_below_the_baseline_is_not_exported(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    failed = models.retrain_and_select(spark, root, baseline_f1=1.0, out_dir=str(tmp_path / "bad"))
    assert not failed.filter("adopted").first().gate_passed
    assert [p.name for p in (tmp_path / "bad").iterdir()] == ["candidates"]
    models.retrain_and_select(spark, root, baseline_f1=0.0, out_dir=str(tmp_path / "good"))
    assert {"baseline", "model", "smoke_cases"} <= {p.name for p in (tmp_path / "good").iterdir()}


def test_large_dictionary(spark):
    aliases = spark.createDataFrame(
        [(f"CLASS{k % 50:02}", k % 50, f"alias number {k}", k) for k in range(6000)] + [("UNKNOWN", 99, None, 0)],
        "class_name string, class_order int, alias string, alias_order int")
    rows = spark.createDataFrame([("Alias Number 5999 ",), ("alias  nmber 5999",), (None,), ("qqqq",)], "treatment string")
    found = {r.treatment: (r.treatment_canonical, r.match_stage) for r in treatments.canonicalize(rows, aliases).collect()}
    assert found["Alias Number 5999 "] == ("CLASS49", "exact")
    assert found["alias  nmber 5999"][1] == "fuzzy"
    assert found[None] == found["qqqq"] == ("UNKNOWN", "none")


def test_forest_scores_every_holdout_row(spark, data_dir):
    from chairtime.plans import feature_store

    root = f"{data_dir}/sf0.01"
    scored = models.train_forest(spark, root).cache()
    assert scored.count() == feature_store.stratified_holdout(spark, root).filter("split = 'holdout'").count()
    labelled = scored.filter(F.col(features.LABEL).isNotNull())
    right = labelled.select(F.avg((F.col("predicted_slot") == F.col(features.LABEL)).cast("int"))).first()[0]
    most = labelled.groupBy(features.LABEL).count().agg(F.max("count")).first()[0] / labelled.count()
    assert right >= most - 0.02


def test_a_failed_gate_stops_the_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert monitoring.regression_gate(spark, root).first().passed
    with pytest.raises(monitoring.GateFailed):
        monitoring.regression_gate(spark, root, version="unheard of")
    row = monitoring.regression_gate(spark, root, version="unheard of", require_pass=False).first()
    assert (row.macro_f1, row.mae, row.passed) == (0.0, None, False)
