"""Jobs on raw clinic exports: merge, de-duplicate, normalise, pseudonymise,
generalise, k-anonymise, and the older raw-export feature path."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chairtime.functions import pseudonym as ps
from chairtime.functions import slots as sl
from chairtime.functions import text as tx
from chairtime.functions import timeparse as tp
from chairtime.operators import features as fe
from chairtime.operators import privacy as pv
from chairtime.operators import profiles as pr
from chairtime.operators import splits as sp
from chairtime.operators.workload import day_workload
from chairtime.plans.feature_store import write_feature_store
from chairtime.session import run_dir
from chairtime.sources import store
from chairtime.sources.csv_files import merge_csv
from chairtime.sources.tables import EXPORT_CSV, read_table

log = logging.getLogger(__name__)
ROW_KEY = ("export_file", "export_row")


def exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "appointment_exports")


def csv_merge(spark: SparkSession, root: str) -> DataFrame:
    """All records of the raw CSV exports as one table, with each one's file and line."""
    return merge_csv(read_table(spark, root, "export_csv_files"), EXPORT_CSV)


def merge_exports(spark: SparkSession, root: str) -> DataFrame:
    out = pv.merge_order(exports(spark, root))
    return out.select("merge_order", "file_index", "export_file", "export_row", "appointment_id", "clinic_name",
                      "license_no", "total_amount", "appointment_start")


def dedup_exports_keep_last(spark: SparkSession, root: str) -> DataFrame:
    out = pv.dedup_keep_last(exports(spark, root))
    return out.select("appointment_id", "export_file", "export_row", "total_amount", "clinic_name",
                      "appointment_start", "copies", "changed")


def export_revisions(spark: SparkSession, root: str) -> DataFrame:
    return pv.export_revisions(exports(spark, root))


def export_precheck(spark: SparkSession, root: str) -> DataFrame:
    return pv.export_precheck(exports(spark, root))


def normalize_identifiers(spark: SparkSession, root: str) -> DataFrame:
    pairs = exports(spark, root).select("clinic_name", "license_no").distinct()
    return pv.normalize_identifiers(pairs)


def pseudonymize_ids(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    key = key or ps.new_key()
    norm = pv.normalize_identifiers(exports(spark, root))
    out = pv.pseudonymize(norm, {
        "clinic_pseudo_id": ("clinic_norm", pv.PSEUDONYM_PREFIXES["clinic"]),
        "dentist_pseudo_id": ("licence_norm", pv.PSEUDONYM_PREFIXES["dentist"]),
        "appointment_pseudo_id": ("appointment_id", pv.PSEUDONYM_PREFIXES["appointment"]),
    }, key)
    return out.select(*ROW_KEY, "clinic_pseudo_id", "dentist_pseudo_id", "appointment_pseudo_id")


def generalize_times(spark: SparkSession, root: str) -> DataFrame:
    return pv.generalize_time(exports(spark, root)).select(
        *ROW_KEY, "appt_year_month", "appt_day_of_week", "appt_hour_bucket")


def minute_offsets(spark: SparkSession, root: str) -> DataFrame:
    return pv.minute_offsets(exports(spark, root)).select(*ROW_KEY, *pv.OFFSET_COLUMNS)


def k_anonymity_filter(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    visits = read_table(spark, root, "visit_records")
    removed = k_anonymity_removed(spark, root, k).first()
    log.info("%s rows in %s groups of fewer than %s are removed", removed.rows_removed, removed.groups_removed, k)
    kept = pv.k_anonymity_filter(visits, k=k)
    return kept.select("appointment_pseudo_id", *pv.QUASI_IDENTIFIERS, "dentist_pseudo_id",
                       "scheduled_duration_min")


def k_anonymity_removed(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Rows and groups the filter removes (its report)."""
    rep = pv.k_anonymity_report(read_table(spark, root, "visit_records"), k=k)
    return rep.select(F.col("violating_rows").alias("rows_removed"), F.col("violating_groups").alias("groups_removed"))


def k_anonymity_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return pv.k_anonymity_report(read_table(spark, root, "visit_records"), k=k)


def anonymize_exports(spark: SparkSession, root: str, key: bytes | None = None, k: int = 5,
                      out_dir: str | None = None) -> DataFrame:
    """Raw exports -> k-anonymous appointments, written partitioned by month with
    a CSV copy; step counts are logged and written beside the table."""
    key = key or ps.new_key()
    out_dir = out_dir or run_dir(spark, "anonymize")
    raw = exports(spark, root)
    pre = pv.export_precheck(raw).first()
    log.info("pre-check: %s", pre.asDict())
    names = ("merged", "deduplicated", "with_dentist", "k_anonymous")
    obs = {n: Observation(n) for n in names}

    def stage(shaped: DataFrame) -> DataFrame:
        shaped.write.mode("errorifexists").parquet(f"{out_dir}/shaped")
        return spark.read.schema(shaped.schema).parquet(f"{out_dir}/shaped")

    table = pv.anonymize(raw, key, k=k, observe=obs, stage=stage)
    table.write.mode("errorifexists").partitionBy("appt_year_month").parquet(f"{out_dir}/visits")
    counts = [(n, int(obs[n].get.get("rows", 0))) for n in names]
    log.info("rows kept per step: %s", counts)
    spark.createDataFrame(counts, "step string, rows long").coalesce(1).write.mode("errorifexists") \
        .parquet(f"{out_dir}/step_counts")
    written = spark.read.schema(table.schema).parquet(f"{out_dir}/visits").select(*pv.ANONYMIZED_COLUMNS)
    pv.k_anonymity_report(written, k=k).write.mode("errorifexists").parquet(f"{out_dir}/k_anonymity_report")
    store.write_csv(written, f"{out_dir}/visits_csv")
    return written


def exports_to_feature_store(spark: SparkSession, root: str, key: bytes | None = None, k: int = 5,
                             out_dir: str | None = None) -> DataFrame:
    """Raw exports -> train and test matrices in one run.

    The anonymized visits in between, with those that name no dentist and with each visit's
    place in the dentist's day, are written under ``visits``; the rows left by each step
    beside them. A split that k-anonymity empties is no error.
    """
    out_dir = out_dir or run_dir(spark, "exports_to_feature_store")
    obs = {n: Observation(n) for n in ("merged", "deduplicated", "k_anonymous")}

    def stage(shaped: DataFrame) -> DataFrame:
        shaped.write.mode("errorifexists").parquet(f"{out_dir}/shaped")
        return spark.read.schema(shaped.schema).parquet(f"{out_dir}/shaped")

    table = pv.anonymize(exports(spark, root), key or ps.new_key(), k=k, drop_null_dentist=False, observe=obs,
                         stage=stage, day_ranks=True)
    table.write.mode("errorifexists").partitionBy("appt_year_month").parquet(f"{out_dir}/visits")
    counts = [(n, int(o.get.get("rows", 0))) for n, o in obs.items()]
    log.info("rows kept per step: %s", counts)
    spark.createDataFrame(counts, "step string, rows long").coalesce(1).write.mode("errorifexists") \
        .parquet(f"{out_dir}/step_counts")
    visits = spark.read.schema(table.schema).parquet(f"{out_dir}/visits")
    split = sp.month_split(fe.leakage_guard(visits), check=False)
    return write_feature_store(split, read_table(spark, root, "treatment_aliases"), out_dir, allow_empty=True)


def dentist_day_workload(spark: SparkSession, root: str) -> DataFrame:
    """Booked, double-booked, idle and overrun minutes of each dentist's days."""
    return day_workload(pv.dedup_keep_last(
        exports(spark, root).select("appointment_id", *pv.EXPORT_ORDER, "license_no", *pv.TIME_COLUMNS), amount_col=None))


# ---- older raw-export feature path -------------------------------------------------

def actual_and_scheduled(df: DataFrame) -> DataFrame:
    return (df.withColumn("actual_duration", tp.fractional_minutes(tp.parse_wall_clock("check_in_time"),
                                                                  tp.parse_wall_clock("receipt_time")))
              .withColumn("scheduled_duration", tp.fractional_minutes(tp.parse_wall_clock("appointment_start"),
                                                                     tp.parse_wall_clock("appointment_end"))))


def duration_range_filter(spark: SparkSession, root: str) -> DataFrame:
    df = actual_and_scheduled(exports(spark, root))
    kept = df.filter(F.col("actual_duration").between(10, 150) & F.col("scheduled_duration").between(5, 180))
    return kept.select(*ROW_KEY, "appointment_id", "actual_duration", "scheduled_duration")


def duration_class_v1(spark: SparkSession, root: str) -> DataFrame:
    kept = duration_range_filter(spark, root)
    return kept.select(*ROW_KEY, "actual_duration", sl.slot_by_edges("actual_duration").alias("duration_class"))


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return fe.fill_defaults(exports(spark, root)).select(*ROW_KEY, "total_amount", "tooth_count", "has_notes",
                                                         "treatment_text")


def chrono_split(spark: SparkSession, root: str) -> DataFrame:
    return sp.chrono_split(exports(spark, root)).select(*ROW_KEY, "appointment_id", "split")


def complex_keyword_flag(spark: SparkSession, root: str) -> DataFrame:
    return fe.complex_keyword_flag(exports(spark, root)).select(*ROW_KEY, "has_complex_treatment",
                                                                "treatment_count")


def notes_keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    return fe.notes_keyword_flags(exports(spark, root)).select(*ROW_KEY, *tx.NOTES_KEYWORD_GROUPS)


def time_of_day_v1(spark: SparkSession, root: str) -> DataFrame:
    return fe.time_of_day_v1(exports(spark, root)).select(*ROW_KEY, "time_of_day_enc", "day_of_week")


def branch_median_feature(spark: SparkSession, root: str) -> DataFrame:
    df = actual_and_scheduled(exports(spark, root))
    kept = df.filter(F.col("actual_duration").between(10, 150) & F.col("scheduled_duration").between(5, 180))
    out = pr.group_median_feature(kept, "branch_id", "actual_duration", "branch_median_duration")
    return out.select(*ROW_KEY, "branch_id", "branch_median_duration")


def first_case_flag(spark: SparkSession, root: str) -> DataFrame:
    df = exports(spark, root).withColumn("_checkin", tp.parse_wall_clock("check_in_time"))
    return pr.first_case_flag(df, "branch_id", "_checkin").select(*ROW_KEY, "is_first_case")


def rank_in_day(spark: SparkSession, root: str) -> DataFrame:
    latest = pv.dedup_keep_last(exports(spark, root), amount_col=None)
    df = (latest.withColumn("_dentist", tx.normalize_licence("license_no"))
          .withColumn("_start", tp.parse_wall_clock("appointment_start")))
    out = pr.rank_in_day(df, "_dentist", "_start", "appointment_id")
    return out.select("appointment_id", "has_dentist_id", "appointment_rank_in_day", "is_first_case")


def build_feature_store_v1(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raw exports -> the 10-feature matrix with the older date split.

    Writes the train, validation and test splits under ``out_dir`` and the rows
    each filter dropped (counted during that write) beside them.
    """
    out_dir = out_dir or run_dir(spark, "feature_store_v1")
    obs = {n: Observation(n) for n in ("input", "complete", "actual_in_range", "scheduled_in_range")}
    raw = actual_and_scheduled(exports(spark, root)).observe(obs["input"], F.count(F.lit(1)).alias("rows"))
    complete = raw.filter(F.col("receipt_time").isNotNull() & F.col("check_in_time").isNotNull()
                          & F.col("treatment").isNotNull()).observe(obs["complete"], F.count(F.lit(1)).alias("rows"))
    stage1 = complete.filter(F.col("actual_duration").between(10, 150)).observe(
        obs["actual_in_range"], F.count(F.lit(1)).alias("rows"))
    stage1 = stage1.withColumn("_checkin", tp.parse_wall_clock("check_in_time"))
    stage1 = pr.first_case_flag(stage1, "branch_id", "_checkin")
    stage1 = pr.group_median_feature(stage1, "branch_id", "actual_duration", "branch_median_duration")
    kept = stage1.filter(F.col("scheduled_duration").between(5, 180)).observe(
        obs["scheduled_in_range"], F.count(F.lit(1)).alias("rows"))
    kept = fe.complex_keyword_flag(kept)
    kept = fe.time_of_day_v1(kept)
    kept = (kept.withColumn("tooth_count", tx.comma_pieces("tooth_no", 1))
                .withColumn("total_amount", F.when(F.col("total_amount").isNull() | F.isnan("total_amount"),
                                                   F.lit(0.0)).otherwise(F.col("total_amount")))
                .withColumn("has_notes", F.col("notes").isNotNull().cast("int"))
                .withColumn("duration_class", sl.slot_by_edges("actual_duration")))
    month, day = F.month("_checkin"), F.dayofmonth("_checkin")
    split = (F.when(month.between(1, 3), "train").when((month == 4) & (day <= 15), "validation")
             .when((month == 4) & (day >= 16), "test"))
    out = kept.withColumn("split", split).select(
        "appointment_id", *ROW_KEY, "split", "treatment_count", "has_complex_treatment", "tooth_count",
        "time_of_day_enc", "is_first_case", "branch_median_duration", "scheduled_duration", "total_amount",
        "has_notes", "day_of_week", "duration_class")
    out.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/matrix")
    steps = ["input", "complete", "actual_in_range", "scheduled_in_range"]
    counts = [int(obs[n].get.get("rows", 0)) for n in steps]
    dropped = [(n, counts[i - 1] - counts[i]) for i, n in enumerate(steps) if i > 0]
    log.info("rows dropped per filter: %s", dropped)
    spark.createDataFrame(dropped, "filter string, rows_dropped long").coalesce(1).write.mode("errorifexists") \
        .parquet(f"{out_dir}/dropped")
    return spark.read.schema(out.schema).parquet(f"{out_dir}/matrix").select(*out.columns)


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------

_WALL = r"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"


def _ts(c: str) -> str:
    return f"CASE WHEN {_WALL.format(c=c)} THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


MERGE_EXPORTS_SQL = """
SELECT row_number() OVER (ORDER BY export_file, export_row) AS merge_order,
       dense_rank() OVER (ORDER BY export_file)::INT AS file_index,
       export_file, export_row, appointment_id, clinic_name, license_no, total_amount, appointment_start
FROM appointment_exports
"""

DEDUP_EXPORTS_KEEP_LAST_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY export_file DESC, export_row DESC) AS rn,
         count(*) OVER (PARTITION BY appointment_id) AS copies,
         count(DISTINCT coalesce(CAST(total_amount AS VARCHAR), '<null>')) OVER (PARTITION BY appointment_id) AS nd
  FROM appointment_exports)
SELECT appointment_id, export_file, export_row, total_amount, clinic_name, appointment_start, copies,
       nd > 1 AS changed
FROM ranked WHERE rn = 1
"""

EXPORT_REVISIONS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY export_file, export_row) AS f,
            row_number() OVER (PARTITION BY appointment_id ORDER BY export_file DESC, export_row DESC) AS l
  FROM appointment_exports),
g AS (SELECT appointment_id, count(DISTINCT export_file) AS files, count(*) AS rows,
             min(export_file) AS first_file, max(export_file) AS last_file FROM o GROUP BY 1)
SELECT g.*, a.total_amount AS first_amount, b.total_amount AS last_amount,
       NOT (a.total_amount IS NOT DISTINCT FROM b.total_amount
            OR (isnan(a.total_amount) AND isnan(b.total_amount))) AS amount_changed
FROM g JOIN o a ON a.appointment_id IS NOT DISTINCT FROM g.appointment_id AND a.f = 1
       JOIN o b ON b.appointment_id IS NOT DISTINCT FROM g.appointment_id AND b.l = 1
WHERE files >= 2
"""

EXPORT_PRECHECK_SQL = """
WITH pc AS (SELECT clinic_name, count(DISTINCT branch_id) AS b FROM appointment_exports
            WHERE clinic_name IS NOT NULL GROUP BY 1)
SELECT count(*) AS rows, count(DISTINCT clinic_name) AS clinics, count(DISTINCT branch_id) AS branches,
       count(DISTINCT license_no) AS licences,
       (SELECT min(b) FROM pc) AS branches_per_clinic_min,
       (SELECT trunc(quantile_cont(b, 0.5))::BIGINT FROM pc) AS branches_per_clinic_median,
       (SELECT max(b) FROM pc) AS branches_per_clinic_max,
       count(*) FILTER (WHERE clinic_name IS NULL) AS null_clinic,
       count(*) FILTER (WHERE branch_id IS NULL) AS null_branch,
       count(*) FILTER (WHERE license_no IS NULL) AS null_licence,
       count(*) FILTER (WHERE appointment_start IS NULL) AS null_start
FROM appointment_exports
"""

GENERALIZE_TIMES_SQL = f"""
WITH t AS (SELECT export_file, export_row, {_ts('appointment_start')} AS ts FROM appointment_exports)
SELECT export_file, export_row, strftime(ts, '%Y-%m') AS appt_year_month,
       (isodow(ts) - 1)::INT AS appt_day_of_week, (hour(ts) // 4 * 4)::INT AS appt_hour_bucket
FROM t
"""

MINUTE_OFFSETS_SQL = f"""
WITH t AS (SELECT export_file, export_row, {_ts('appointment_start')} AS s, {_ts('appointment_end')} AS e,
                  {_ts('check_in_time')} AS c, {_ts('treatment_record_time')} AS r, {_ts('receipt_time')} AS p
           FROM appointment_exports)
SELECT export_file, export_row,
       floor(epoch(e) / 60 - epoch(s) / 60)::BIGINT AS scheduled_duration_min,
       floor((epoch(c) - epoch(s)) / 60)::BIGINT AS checkin_delay_min,
       floor((epoch(r) - epoch(s)) / 60)::BIGINT AS tx_record_offset_min,
       floor((epoch(p) - epoch(s)) / 60)::BIGINT AS receipt_offset_min
FROM t
"""

K_ANONYMITY_FILTER_SQL = """
SELECT appointment_pseudo_id, clinic_pseudo_id, appt_year_month, appt_day_of_week, appt_hour_bucket,
       dentist_pseudo_id, scheduled_duration_min
FROM (SELECT *, count(*) OVER (PARTITION BY clinic_pseudo_id, appt_year_month, appt_day_of_week,
                                            appt_hour_bucket) AS n FROM visit_records)
WHERE n >= 5
"""

K_ANONYMITY_REPORT_SQL = """
WITH g AS (SELECT count(*) AS n FROM visit_records
           GROUP BY clinic_pseudo_id, appt_year_month, appt_day_of_week, appt_hour_bucket),
s AS (SELECT count(*) AS total_groups, count(*) FILTER (WHERE n < 5) AS violating_groups,
             coalesce(sum(n) FILTER (WHERE n < 5), 0)::BIGINT AS violating_rows,
             coalesce(sum(n), 0)::BIGINT AS total_rows FROM g)
SELECT *, CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * violating_rows / total_rows END AS violating_pct,
       CASE WHEN violating_groups = 0 THEN NULL
            WHEN 100.0 * violating_rows / total_rows < 1 THEN 'minor'
            WHEN 100.0 * violating_rows / total_rows < 5 THEN 'moderate' ELSE 'severe' END AS verdict
FROM s
"""

_DURATIONS = f"""
  SELECT *, (epoch({_ts('receipt_time')}) - epoch({_ts('check_in_time')})) / 60.0 AS actual_duration,
            (epoch({_ts('appointment_end')}) - epoch({_ts('appointment_start')})) / 60.0 AS scheduled_duration
  FROM appointment_exports"""

DURATION_RANGE_FILTER_SQL = f"""
SELECT export_file, export_row, appointment_id, actual_duration, scheduled_duration
FROM ({_DURATIONS})
WHERE actual_duration BETWEEN 10 AND 150 AND scheduled_duration BETWEEN 5 AND 180
"""

DURATION_CLASS_V1_SQL = f"""
SELECT export_file, export_row, actual_duration,
       CASE WHEN actual_duration <= 22 THEN 15 WHEN actual_duration <= 37 THEN 30
            WHEN actual_duration <= 52 THEN 45 WHEN actual_duration <= 67 THEN 60
            WHEN actual_duration <= 82 THEN 75 WHEN actual_duration <= 97 THEN 90 ELSE 105 END AS duration_class
FROM ({_DURATIONS})
WHERE actual_duration BETWEEN 10 AND 150 AND scheduled_duration BETWEEN 5 AND 180
"""

FILL_DEFAULTS_SQL = """
SELECT export_file, export_row,
       CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END AS total_amount,
       coalesce(len(string_split(tooth_no, ',')), 1)::INT AS tooth_count,
       (notes IS NOT NULL)::INT AS has_notes, coalesce(treatment, 'unknown') AS treatment_text
FROM appointment_exports
"""

CHRONO_SPLIT_SQL = f"""
SELECT export_file, export_row, appointment_id,
       CASE WHEN month(c) BETWEEN 1 AND 3 THEN 'train'
            WHEN month(c) = 4 AND day(c) <= 15 THEN 'validation'
            WHEN month(c) = 4 AND day(c) >= 16 THEN 'test' END AS split
FROM (SELECT *, {_ts('check_in_time')} AS c FROM appointment_exports)
WHERE month(c) BETWEEN 1 AND 4
"""

COMPLEX_KEYWORD_FLAG_SQL = """
SELECT export_file, export_row,
       coalesce((lower(treatment) SIMILAR TO '.*(root|endo|รากฟัน|crown|ครอบ|bridge|สะพาน|implant|ฝัง|extract|ถอน|ผ่าตัด|surgery).*')::INT, 0)
         AS has_complex_treatment,
       coalesce(len(string_split(treatment, ',')), 1)::INT AS treatment_count
FROM appointment_exports
"""

NOTES_KEYWORD_FLAGS_SQL = """
SELECT export_file, export_row,
  coalesce((contains(lower(notes), 'ผ่า') OR contains(lower(notes), 'ผ่าตัด') OR contains(lower(notes), 'surgery')
            OR contains(lower(notes), 'extraction complex'))::INT, 0) AS has_surgical_kw,
  coalesce((contains(lower(notes), 'ยาก') OR contains(lower(notes), 'ซับซ้อน') OR contains(lower(notes), 'ลึก')
            OR contains(lower(notes), 'คุด'))::INT, 0) AS has_difficult_kw,
  coalesce((contains(lower(notes), 'กลัว') OR contains(lower(notes), 'คลายกังวล')
            OR contains(lower(notes), 'sedation'))::INT, 0) AS has_anxiety_kw,
  coalesce((contains(lower(notes), 'ซ้ำ') OR contains(lower(notes), 'repeat')
            OR contains(lower(notes), 'rework'))::INT, 0) AS has_retry_kw
FROM appointment_exports
"""

TIME_OF_DAY_V1_SQL = f"""
SELECT export_file, export_row,
       CASE WHEN c IS NULL THEN NULL WHEN hour(c) BETWEEN 6 AND 11 THEN 0
            WHEN hour(c) BETWEEN 12 AND 16 THEN 1 ELSE 2 END AS time_of_day_enc,
       (isodow(c) - 1)::INT AS day_of_week
FROM (SELECT *, {_ts('check_in_time')} AS c FROM appointment_exports)
"""

BRANCH_MEDIAN_FEATURE_SQL = f"""
WITH k AS (SELECT * FROM ({_DURATIONS})
           WHERE actual_duration BETWEEN 10 AND 150 AND scheduled_duration BETWEEN 5 AND 180)
SELECT export_file, export_row, branch_id,
       CASE WHEN branch_id IS NULL THEN (SELECT quantile_cont(actual_duration, 0.5) FROM k)
            ELSE quantile_cont(actual_duration, 0.5) OVER (PARTITION BY branch_id) END AS branch_median_duration
FROM k
"""

FIRST_CASE_FLAG_SQL = f"""
WITH t AS (SELECT export_file, export_row, branch_id, {_ts('check_in_time')} AS c FROM appointment_exports)
SELECT export_file, export_row,
       CASE WHEN branch_id IS NULL OR c IS NULL THEN 0
            WHEN row_number() OVER (PARTITION BY branch_id, CAST(c AS DATE), (branch_id IS NULL OR c IS NULL)
                                    ORDER BY c, export_file, export_row) = 1 THEN 1 ELSE 0 END AS is_first_case
FROM t
"""
