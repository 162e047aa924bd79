"""Source and sink round trips on small files the tests write."""

import os
import tempfile

from pyspark.sql import functions as F

from chairtime.sources import csv_files, store
from chairtime.sources.tables import EXPORT_CSV


def test_csv_exports_align_by_name(spark):
    folder = tempfile.mkdtemp(prefix="chairtime-csv-")
    # Made-up export files: columns in different orders, a quoted newline, a literal 'NA'.
    a = os.path.join(folder, "appointments_export_2025-01.csv")
    b = os.path.join(folder, "appointments_export_2025-02.csv")
    with open(a, "w", encoding="utf-8") as f:
        f.write('appointment_id,clinic_name,total_amount,notes\n'
                'APT-1,Smile Clinic,100.5,"two\nlines"\n'
                'APT-2,NA,abc,\n')
    with open(b, "w", encoding="utf-8") as f:
        f.write('total_amount,appointment_id,license_no\n'
                '200,APT-1,ท.123\n')
    df = csv_files.read_csv_exports(spark, [a, b], EXPORT_CSV)
    rows = {(r.file_name, r.line_number): r for r in df.collect()}
    assert len(rows) == 3
    first = rows[("appointments_export_2025-01.csv", 2)]
    assert first.appointment_id == "APT-1" and first.total_amount == 100.5 and first.notes == "two\nlines"
    second = rows[("appointments_export_2025-01.csv", 4)]
    assert second.clinic_name == "NA" and second.total_amount is None
    third = rows[("appointments_export_2025-02.csv", 2)]
    assert third.license_no == "ท.123" and third.total_amount == 200.0 and third.clinic_name is None


def test_lookup_json_round_trip(spark):
    prof = spark.createDataFrame([("D_1", 30.0, 0.1, 50), ("__global__", 28.0, None, 900)],
                                 "entity_id string, median_duration double, pct_long double, case_count long")
    path = os.path.join(tempfile.mkdtemp(prefix="chairtime-lookup-"), "doctor_profile")
    store.write_lookup(prof, "entity_id", path)
    back = store.read_lookup(spark, path, "entity_id", store.lookup_schema(prof, "entity_id"))
    assert sorted(back.collect()) == sorted(prof.collect())


def test_matrix_io_refuses_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="chairtime-matrix-"), "m")
    empty = spark.range(0).select(F.lit("train").alias("split"), F.col("id"))
    store.write_matrix(empty, path)
    try:
        store.read_matrix(spark, path)
    except Exception as e:
        assert "empty" in str(e) or "infer" in str(e).lower()
    else:
        raise AssertionError("an empty matrix must not be read as valid input")
