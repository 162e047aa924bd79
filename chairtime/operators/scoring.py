"""Request validation and mapping to transformer rows, and the join of logged
predictions with reported outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.functions import jsonvals as js
from chairtime.functions import text as tx
from chairtime.functions import timeparse as tp

REJECT_REASONS = ("malformed_json", "blank_treatment", "blank_clinic", "bad_amount", "bad_time")


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (request_id, received_at) with ``valid``, ``reason``
    and the parsed body (``_body`` VARIANT) for later mapping."""
    return check_bodies(requests.dropDuplicates(["request_id", "received_at"]))


def check_bodies(requests: DataFrame) -> DataFrame:
    """Every row with ``valid``, ``reason`` and ``_body``, as in :func:`validate_requests`."""
    df = requests.withColumn("_body", js.parse("body"))
    v = F.col("_body")

    def blank(key):
        text = js.as_string(v, key)
        return text.isNull() | (tx.strip_ws(text) == "")

    amount_bad = js.as_amount(v, "totalAmount").isNull()
    time_bad = tp.parse_iso_local(js.as_string(v, "selectedDateTime")).isNull()
    reason = (F.when(~js.is_object(v), "malformed_json")
              .when(blank("treatmentSymptoms"), "blank_treatment")
              .when(blank("clinicId"), "blank_clinic")
              .when(amount_bad, "bad_amount")
              .when(time_bad, "bad_time"))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def serving_hour_bucket(hour: F.Column) -> F.Column:
    """Serving rule: 4-7 -> 4, 8-11 -> 8, 12-15 -> 12, 16-19 -> 16, else 20."""
    return (F.when(hour.between(4, 7), 4).when(hour.between(8, 11), 8).when(hour.between(12, 15), 12)
            .when(hour.between(16, 19), 16).otherwise(20)).cast("int")


def time_of_day_label(bucket: F.Column) -> F.Column:
    return (F.when(bucket.isin(4, 8), "morning").when(bucket == 12, "afternoon")
            .when(bucket == 16, "evening").otherwise("night"))


def requests_to_rows(validated: DataFrame) -> DataFrame:
    """Valid requests -> transformer input rows, one per request id (earliest
    delivery)."""
    valid = validated.filter("valid")
    earliest = (valid.groupBy("request_id")
                .agg(F.min_by(F.struct("received_at", "_body"), F.col("received_at")).alias("_e"))
                .select("request_id", "_e.received_at", "_e._body"))
    v = F.col("_body")

    def nullable_list(key):
        text = js.as_string(v, key)
        return F.when(~text.isin("", "none"), text)

    doctor = js.as_string(v, "doctorId")
    notes = js.as_string(v, "notes")
    ts = tp.parse_iso_local(js.as_string(v, "selectedDateTime"))
    bucket = serving_hour_bucket(F.hour(ts))
    return earliest.select(
        "request_id", "received_at",
        js.as_string(v, "clinicId").alias("clinic_pseudo_id"),
        doctor.alias("dentist_pseudo_id"),
        (doctor.isNotNull() & (doctor != "")).cast("int").alias("has_dentist_id"),
        js.as_string(v, "treatmentSymptoms").alias("treatment"),
        nullable_list("toothNumbers").alias("tooth_no"),
        nullable_list("surfaces").alias("surfaces"),
        js.as_amount(v, "totalAmount").alias("total_amount"),
        F.coalesce((notes.isNotNull() & (tx.strip_ws(notes) != "")).cast("int"), F.lit(0)).alias("has_notes"),
        tp.weekday_monday0(ts).alias("appt_day_of_week"),
        bucket.alias("appt_hour_bucket"),
        time_of_day_label(bucket).alias("time_of_day"),
        F.lit(0).alias("is_first_case"),
        F.lit(None).cast("int").alias("appointment_rank_in_day"),
    )


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per request id: the outcome with the largest arrival_seq, and the count."""
    return (outcomes.groupBy("request_id")
            .agg(F.max_by(F.struct("actual_duration", "completed_at"), F.col("arrival_seq")).alias("_o"),
                 F.count(F.lit(1)).alias("outcome_count"))
            .select("request_id", "_o.actual_duration", "_o.completed_at", "outcome_count"))


def attach_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every log row with its latest outcome (null when none) and outcome_count.
    Both tables stay append-only; corrections resolve here, on read."""
    latest = latest_outcomes(outcomes).withColumnRenamed("request_id", "_rid")
    return (log.join(latest, log["request_id"] == latest["_rid"], "left").drop("_rid")
            .withColumn("outcome_count", F.coalesce("outcome_count", F.lit(0)).cast("long")))


def orphan_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    ids = log.select(F.col("request_id").alias("_rid"))
    return outcomes.join(ids, outcomes["request_id"] == ids["_rid"], "left_anti")
