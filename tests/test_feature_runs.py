"""Feature stores built from raw exports and from screened visits, against the plain jobs."""

import pytest
from pyspark.sql import functions as F

from chairtime.operators import treatments as tm
from chairtime.operators.features import FEATURES
from chairtime.plans import feature_store as fs
from chairtime.plans import ingest as ig

PROFILES = [f for f in FEATURES if f.startswith(("clinic_", "doctor_"))]


def test_screened_store_is_the_store_of_the_visits_that_pass(spark, data_dir, tmp_path):
    root = str(tmp_path)
    visits = fs.visits(spark, f"{data_dir}/sf0.01")
    # Made up for the test: one month loses its treatments, and some bookings are absurdly long.
    spoilt = visits.withColumns({
        "treatment": F.when(F.col("appt_year_month") != "2024-12", F.col("treatment")),
        "scheduled_duration_min": F.when(F.crc32("appointment_pseudo_id") % 50 == 0, F.lit(500))
        .otherwise(F.col("scheduled_duration_min")).cast("long")})
    spoilt.write.parquet(f"{root}/all/visit_records.parquet")
    fs.aliases(spark, f"{data_dir}/sf0.01").write.parquet(f"{root}/all/treatment_aliases.parquet")
    out = fs.screened_feature_store(spark, f"{root}/all").toPandas()
    assert set(out.status) == {"stored", "quarantined"} and set(out.reason.dropna()) == {"batch", "duration"}

    records = spark.read.parquet(f"{root}/all/visit_records.parquet").toPandas().set_index("appointment_pseudo_id")
    share = records.groupby("appt_year_month").treatment.apply(lambda t: t.isna().mean())
    want = {}
    for i, month, minutes in zip(records.index, records.appt_year_month, records.scheduled_duration_min, strict=True):
        if month <= "2025-02" or month == "2025-04":
            want[i] = "batch" if share[month] > 0.02 else "duration" if minutes < 5 or minutes > 180 else None
    assert {i: r if isinstance(r, str) else None for i, r in zip(out.appointment_pseudo_id, out.reason, strict=True)} == want
    assert out[out.status == "quarantined"][[*FEATURES, "scheduled_duration_min", "duration_class"]].isna().all(axis=None)

    stored = [i for i, reason in want.items() if reason is None]
    passing = spark.createDataFrame([(i,) for i in stored], "appointment_pseudo_id string")
    (spark.read.parquet(f"{root}/all/visit_records.parquet").join(passing, "appointment_pseudo_id", "left_semi")
     .write.parquet(f"{root}/passing/visit_records.parquet"))
    fs.aliases(spark, f"{data_dir}/sf0.01").write.parquet(f"{root}/passing/treatment_aliases.parquet")
    plain = fs.split_matrix(spark, f"{root}/passing").toPandas().set_index("appointment_pseudo_id").sort_index()
    ours = out[out.status == "stored"].set_index("appointment_pseudo_id").sort_index()
    assert ours[list(FEATURES)].astype(float).equals(plain[list(FEATURES)].astype(float))


def test_exports_reach_the_store_with_day_ranks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    key = b"k" * 32
    out = ig.exports_to_feature_store(spark, root, key=key, k=1).toPandas().set_index("appointment_pseudo_id")
    ids = (ig.exports(spark, root).select("appointment_id").distinct()
           .withColumn("appointment_pseudo_id", ig.ps.pseudonym("appointment_id", key, "A_")))
    ranks = ig.rank_in_day(spark, root).join(ids, "appointment_id").toPandas().set_index("appointment_pseudo_id").loc[out.index]
    assert out.index.is_unique and set(out.has_dentist_id) == {0, 1}
    for column in ("has_dentist_id", "is_first_case", "appointment_rank_in_day"):
        assert out[column].tolist() == ranks[column].fillna(0).astype(int).tolist()


def test_without_training_visits_profiles_are_null(spark, data_dir, tmp_path):
    al = fs.aliases(spark, f"{data_dir}/sf0.01")
    april = fs.visits(spark, f"{data_dir}/sf0.01").filter("appt_year_month = '2025-04'")
    split = fs.fe.leakage_guard(april).withColumn("split", F.lit("test"))
    out = fs.write_feature_store(split, al, str(tmp_path / "store"), allow_empty=True).toPandas()
    assert len(out) == april.count() and out[PROFILES].isna().all(axis=None)


def test_lookups_read_back(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = fs.feature_store_roundtrip(spark, root).toPandas()
    doctors = out[out.artifact == "doctor_profile"].set_index("entry")
    fitted = fs.doctor_profile(spark, root).toPandas().set_index("entity_id")
    assert doctors.pct_long.to_dict() == fitted.pct_long.to_dict()
    assert "__global__" in doctors.index


def test_class_aliases_keep_case_spaces_and_order(spark):
    rows = [("B", 1, "b2", 1), ("B", 1, " B1 ", 0), ("B", 1, "last", None), ("b", 0, None, None), ("A", 1, "ฟัน", 0)]
    table = spark.createDataFrame(rows, "class_name string, class_order int, alias string, alias_order int")
    got = {r.class_name: (r.position, r.aliases) for r in tm.class_aliases(table).collect()}
    assert got == {"b": (0, []), "A": (1, ["ฟัน"]), "B": (2, [" B1 ", "b2", "last"])}


def test_a_changed_lookup_is_noticed(spark, data_dir, monkeypatch):
    read = fs.store.read_lookup
    monkeypatch.setattr(fs.store, "read_lookup", lambda *a: read(*a).limit(3))
    with pytest.raises(ValueError, match="differs"):
        fs.feature_store_roundtrip(spark, f"{data_dir}/sf0.001")
