"""Declared schemas of the input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APPOINTMENT_EXPORTS = T.StructType([
    T.StructField("appointment_id", T.StringType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("export_row", T.LongType()),
    T.StructField("clinic_name", T.StringType()),
    T.StructField("branch_id", T.StringType()),
    T.StructField("license_no", T.StringType()),
    T.StructField("treatment", T.StringType()),
    T.StructField("tooth_no", T.StringType()),
    T.StructField("surfaces", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("notes", T.StringType()),
    T.StructField("appointment_start", T.StringType()),
    T.StructField("appointment_end", T.StringType()),
    T.StructField("check_in_time", T.StringType()),
    T.StructField("treatment_record_time", T.StringType()),
    T.StructField("receipt_time", T.StringType()),
])

# The CSV layout of one raw export file (no file name or row number yet).
EXPORT_CSV = T.StructType([f for f in APPOINTMENT_EXPORTS.fields
                           if f.name not in ("export_file", "export_row")])

TREATMENT_ALIASES = T.StructType([
    T.StructField("class_name", T.StringType()),
    T.StructField("class_order", T.IntegerType()),
    T.StructField("alias", T.StringType()),
    T.StructField("alias_order", T.IntegerType()),
])

VISIT_RECORDS = T.StructType([
    T.StructField("appointment_pseudo_id", T.StringType()),
    T.StructField("clinic_pseudo_id", T.StringType()),
    T.StructField("dentist_pseudo_id", T.StringType()),
    T.StructField("treatment", T.StringType()),
    T.StructField("tooth_no", T.StringType()),
    T.StructField("surfaces", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("has_notes", T.IntegerType()),
    T.StructField("appt_year_month", T.StringType()),
    T.StructField("appt_day_of_week", T.IntegerType()),
    T.StructField("appt_hour_bucket", T.IntegerType()),
    T.StructField("scheduled_duration_min", T.LongType()),
    T.StructField("checkin_delay_min", T.LongType()),
    T.StructField("tx_record_offset_min", T.LongType()),
    T.StructField("receipt_offset_min", T.LongType()),
    T.StructField("checked_in", T.IntegerType()),
    T.StructField("treatment_recorded", T.IntegerType()),
    T.StructField("receipt_issued", T.IntegerType()),
    T.StructField("has_dentist_id", T.IntegerType()),
    T.StructField("appointment_rank_in_day", T.IntegerType()),
    T.StructField("is_first_case", T.IntegerType()),
])

PREDICT_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("request_ts", T.StringType()),
    T.StructField("treatment_class", T.StringType()),
    T.StructField("tooth_count", T.IntegerType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("doctor_id", T.StringType()),
    T.StructField("is_first_case", T.IntegerType()),
    T.StructField("doctor_speed_ratio", T.DoubleType()),
    T.StructField("notes", T.StringType()),
    T.StructField("predicted_slot", T.IntegerType()),
    T.StructField("input_payload_json", T.StringType()),
    T.StructField("transformed_features_json", T.StringType()),
    T.StructField("prediction_confidence", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
])

OUTCOME_EVENTS = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("actual_duration", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("completed_at", T.TimestampType()),
])

GAUGE_SAMPLES = T.StructType([
    T.StructField("sampled_at", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

EXPORT_CSV_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("content", T.StringType())])

SCHEMAS = {
    "export_csv_files": EXPORT_CSV_FILES,
    "appointment_exports": APPOINTMENT_EXPORTS,
    "treatment_aliases": TREATMENT_ALIASES,
    "visit_records": VISIT_RECORDS,
    "predict_requests": PREDICT_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "outcome_events": OUTCOME_EVENTS,
    "gauge_samples": GAUGE_SAMPLES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema (Parquet)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
