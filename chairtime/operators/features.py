"""Row-level features: tooth list parsing, list counts, keyword flags, sentinels,
time-of-day codes, slot labels, and the leakage guard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.functions import slots
from chairtime.functions import text as tx
from chairtime.functions import timeparse as tp

# Columns known only after the visit; they must never reach the features.
POST_VISIT_COLUMNS = ("checkin_delay_min", "tx_record_offset_min", "receipt_offset_min")

# The 17 model features, in the order the model and the feature store use.
FEATURES = (
    "treatment_class", "composite_treatment_flag", "has_tooth_no", "tooth_count",
    "is_area_treatment", "surface_count", "total_amount", "has_notes", "appt_day_of_week",
    "appt_hour_bucket", "is_first_case", "has_dentist_id", "appointment_rank_in_day",
    "clinic_median_duration", "clinic_pct_long", "doctor_median_duration", "doctor_pct_long",
)
LABEL = "duration_class"


class LeakageError(ValueError):
    """A post-visit column reached the feature build."""


def leakage_guard(df: DataFrame, banned=POST_VISIT_COLUMNS) -> DataFrame:
    return df.drop(*banned)


def assert_no_leakage(df: DataFrame, banned=POST_VISIT_COLUMNS) -> None:
    present = [c for c in banned if c in df.columns]
    if present:
        raise LeakageError(f"leakage: post-visit column(s) {', '.join(present)} reached the feature build")


def tooth_features(df: DataFrame, col: str = "tooth_no") -> DataFrame:
    value = F.col(col)
    area = F.lower(tx.strip_ws(value)).isin(*tx.AREA_LABELS)
    return (df.withColumn("has_tooth_no", value.isNotNull().cast("int"))
              .withColumn("is_area_treatment", F.coalesce(area.cast("int"), F.lit(0)))
              .withColumn("tooth_count", F.when(value.isNull() | area, F.lit(0))
                          .otherwise(tx.non_blank_items(value)).cast("int")))


def surface_count(df: DataFrame, col: str = "surfaces") -> DataFrame:
    return df.withColumn("surface_count", tx.comma_pieces(col, 0))


def sentinel_fill(df: DataFrame) -> DataFrame:
    """Hour bucket 0 -> -1; day rank -> 0 without a dentist, when null, or absent."""
    out = df.withColumn("appt_hour_bucket",
                        F.when(F.col("appt_hour_bucket") == 0, F.lit(-1))
                        .otherwise(F.col("appt_hour_bucket")).cast("int"))
    if "appointment_rank_in_day" not in df.columns:
        return out.withColumn("appointment_rank_in_day", F.lit(0))
    return out.withColumn("appointment_rank_in_day",
                          F.when((F.col("has_dentist_id") == 0) | F.col("appointment_rank_in_day").isNull(), F.lit(0))
                          .otherwise(F.col("appointment_rank_in_day")).cast("int"))


def duration_class(df: DataFrame, col: str = "scheduled_duration_min", out: str = LABEL) -> DataFrame:
    return df.withColumn(out, slots.slot_ceiling(col))


def complex_keyword_flag(df: DataFrame, col: str = "treatment") -> DataFrame:
    return (df.withColumn("has_complex_treatment", tx.contains_any(col, tx.COMPLEX_KEYWORDS))
              .withColumn("treatment_count", tx.comma_pieces(col, 1)))


def notes_keyword_flags(df: DataFrame, col: str = "notes") -> DataFrame:
    for name, words in tx.NOTES_KEYWORD_GROUPS.items():
        df = df.withColumn(name, tx.contains_any(col, words))
    return df


def time_of_day_v1(df: DataFrame, ts_text: str = "check_in_time") -> DataFrame:
    ts = tp.parse_wall_clock(ts_text)
    hour = F.hour(ts)
    code = F.when(hour.between(6, 11), 0).when(hour.between(12, 16), 1).otherwise(2)
    return (df.withColumn("time_of_day_enc", F.when(ts.isNotNull(), code).cast("int"))
              .withColumn("day_of_week", tp.weekday_monday0(ts)))


def fill_defaults(df: DataFrame) -> DataFrame:
    amount = F.col("total_amount").cast("double")
    return (df.withColumn("total_amount", F.when(amount.isNull() | F.isnan(amount), F.lit(0.0)).otherwise(amount))
              .withColumn("tooth_count", tx.comma_pieces("tooth_no", 1))
              .withColumn("has_notes", F.col("notes").isNotNull().cast("int"))
              .withColumn("treatment_text", F.coalesce(F.col("treatment"), F.lit("unknown"))))
