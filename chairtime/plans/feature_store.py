"""Jobs on the anonymized visits: splits, dictionary, profiles, the 17-feature
matrix and its statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.functions import slots as sl
from chairtime.operators import features as fe
from chairtime.operators import matrix as mx
from chairtime.operators import profiles as pr
from chairtime.operators import splits as sp
from chairtime.operators import stats as st
from chairtime.operators import training as tr
from chairtime.operators import treatments as tm
from chairtime.operators.common import require_rows
from chairtime.session import run_dir
from chairtime.sources import store
from chairtime.sources.tables import read_table

log = logging.getLogger(__name__)
KEY = "appointment_pseudo_id"


def visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visit_records")


def aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "treatment_aliases")


def fitted_profiles(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    return pr.doctor_profile(train), pr.clinic_profile(train)


def train_profiles(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return fitted_profiles(pr.training_rows(visits(spark, root)))


# ---- splits and guards -------------------------------------------------------

def month_split(spark: SparkSession, root: str) -> DataFrame:
    """Train (<= 2025-02) and test (2025-04) visits; an empty side fails."""
    return sp.month_split(visits(spark, root)).select(KEY, "appt_year_month", "split")


def leakage_guard(spark: SparkSession, root: str) -> DataFrame:
    out = fe.leakage_guard(visits(spark, root))
    fe.assert_no_leakage(out)
    return out.select(KEY, "clinic_pseudo_id", "dentist_pseudo_id", "scheduled_duration_min", "checked_in")


def stratified_holdout(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    labelled = fe.duration_class(visits(spark, root))
    return sp.stratified_holdout(labelled, "duration_class", KEY, fraction, seed).select(
        KEY, "duration_class", "split")


# ---- dictionary and matching -------------------------------------------------

def alias_lookup(spark: SparkSession, root: str) -> DataFrame:
    return tm.alias_lookup(aliases(spark, root))


def class_encoding(spark: SparkSession, root: str) -> DataFrame:
    return tm.class_encoding(aliases(spark, root))


def match_prefix(spark: SparkSession, root: str) -> DataFrame:
    return tm.match_prefix(tm.distinct_texts(visits(spark, root)), alias_lookup(spark, root))


def match_exact(spark: SparkSession, root: str) -> DataFrame:
    return tm.match_exact(tm.distinct_texts(visits(spark, root)), alias_lookup(spark, root))


def match_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    return tm.match_fuzzy(tm.distinct_texts(visits(spark, root)), alias_lookup(spark, root))


def canonicalize_treatments(spark: SparkSession, root: str) -> DataFrame:
    out = tm.canonicalize(visits(spark, root), aliases(spark, root))
    return out.select(KEY, "treatment", "treatment_canonical", "match_stage", "treatment_class",
                      "composite_treatment_flag")


def unknown_treatment_rate(spark: SparkSession, root: str) -> DataFrame:
    return tm.unknown_rate(tm.canonicalize(visits(spark, root), aliases(spark, root)))


# ---- row features -------------------------------------------------------------

def tooth_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.tooth_features(visits(spark, root)).select(KEY, "has_tooth_no", "tooth_count", "is_area_treatment")


def surface_count(spark: SparkSession, root: str) -> DataFrame:
    return fe.surface_count(visits(spark, root)).select(KEY, "surface_count")


def sentinel_fill(spark: SparkSession, root: str) -> DataFrame:
    return fe.sentinel_fill(visits(spark, root)).select(
        KEY, "appt_hour_bucket", "appointment_rank_in_day", "is_first_case", "has_dentist_id")


def duration_class(spark: SparkSession, root: str) -> DataFrame:
    return fe.duration_class(visits(spark, root)).select(KEY, "scheduled_duration_min", "duration_class")


def label_codec(spark: SparkSession, root: str) -> DataFrame:
    labels = fe.duration_class(visits(spark, root)).select("duration_class").distinct()
    coded = tr.label_codec(labels, "duration_class")
    return coded.withColumn("decoded", sl.slot_decode("label_index")).select(
        "duration_class", "label_index", "decoded")


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    train = fe.duration_class(pr.training_rows(visits(spark, root)))
    return tr.balanced_weights(train, "duration_class").select("duration_class", "rows", "weight")


# ---- profiles -------------------------------------------------------------------

def doctor_profile(spark: SparkSession, root: str) -> DataFrame:
    return pr.doctor_profile(pr.training_rows(visits(spark, root)))


def approx_doctor_profile(spark: SparkSession, root: str) -> DataFrame:
    out = pr.doctor_profile(pr.training_rows(visits(spark, root)), approx=True)
    return out.select("entity_id", F.col("median_duration").alias("approx_median_duration"), "pct_long",
                      "case_count")


def clinic_profile(spark: SparkSession, root: str) -> DataFrame:
    return pr.clinic_profile(pr.training_rows(visits(spark, root)))


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    return visits(spark, root).filter(F.col("appt_year_month") == pr.TEST_MONTH)


def profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    doctor, clinic = train_profiles(spark, root)
    out = pr.attach_profiles(test_rows(spark, root), doctor, clinic)
    return out.select(KEY, "doctor_median_duration", "doctor_pct_long", "doctor_source",
                      "clinic_median_duration", "clinic_pct_long", "clinic_source")


def profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    doctor, _ = train_profiles(spark, root)
    out = pr.profile_lookup(test_rows(spark, root), doctor, "dentist_pseudo_id", "doctor",
                            gate=F.col("has_dentist_id") == 1)
    g = out.groupBy("clinic_pseudo_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("has_dentist_id") == 1).alias("with_dentist"),
        F.count_if(F.col("doctor_source") == "entity").alias("profiled"))
    return g.withColumn("fallback_share", (F.col("visits") - F.col("profiled")) / F.col("visits"))


def profile_fallback_chain(spark: SparkSession, root: str) -> DataFrame:
    """Dentist median, else clinic median, else the treatment class's training
    median, else the global median."""
    v = visits(spark, root)
    train = pr.training_rows(v)
    doctor, clinic = fitted_profiles(train)
    al = aliases(spark, root)
    classed = tm.canonicalize(v.filter((F.col("appt_year_month") <= pr.TRAIN_MAX_MONTH)
                                       | (F.col("appt_year_month") == pr.TEST_MONTH)), al)
    class_median = (classed.filter(F.col("appt_year_month") <= pr.TRAIN_MAX_MONTH)
                    .groupBy(F.col("treatment_canonical").alias("_cls"))
                    .agg(F.median("scheduled_duration_min").alias("_class_md")))
    test = classed.filter(F.col("appt_year_month") == pr.TEST_MONTH)
    out = pr.attach_profiles(test, doctor, clinic)
    out = out.join(class_median, F.col("treatment_canonical") == F.col("_cls"), "left")
    glob = pr.global_value(doctor, "median_duration")
    tier = (F.when(F.col("doctor_source") == "entity", "dentist")
            .when(F.col("clinic_source") == "entity", "clinic")
            .when(F.col("_class_md").isNotNull(), "class").otherwise("global"))
    value = (F.when(tier == "dentist", F.col("doctor_median_duration"))
             .when(tier == "clinic", F.col("clinic_median_duration"))
             .when(tier == "class", F.col("_class_md")).otherwise(glob))
    return out.select(KEY, value.cast("double").alias("expected_median"), tier.alias("tier"))


def clinic_slot_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Test-month slot shares per clinic beside the clinic's training median."""
    v = visits(spark, root)
    clinic = pr.clinic_profile(pr.training_rows(v))
    test = fe.duration_class(v.filter(F.col("appt_year_month") == pr.TEST_MONTH))
    shares = st.class_distribution(test, "duration_class", by=("clinic_pseudo_id",))
    out = pr.profile_lookup(shares, clinic, "clinic_pseudo_id", "clinic")
    return out.select("clinic_pseudo_id", "duration_class", "rows", "share", "clinic_median_duration",
                      F.col("clinic_source").alias("source"))


def entity_catalog(spark: SparkSession, root: str) -> DataFrame:
    doctor, clinic = train_profiles(spark, root)
    return pr.entity_catalog(doctor, clinic, class_encoding(spark, root))


def target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Mean booked length per clinic, dentist and treatment text in training
    (null is its own value); unseen values get the training mean."""
    v = visits(spark, root)
    train = pr.training_rows(v).filter(F.col("scheduled_duration_min").isNotNull())
    overall = train.agg(F.avg("scheduled_duration_min")).scalar()
    out = v
    for col, name in (("clinic_pseudo_id", "clinic_te"), ("dentist_pseudo_id", "dentist_te"),
                      ("treatment", "treatment_te")):
        enc = train.groupBy(F.col(col).alias(f"_k_{name}")).agg(F.avg("scheduled_duration_min").alias(f"_v_{name}"))
        out = out.join(enc, F.col(col).eqNullSafe(F.col(f"_k_{name}")), "left")
        out = out.withColumn(name, F.coalesce(F.col(f"_v_{name}"), overall)).drop(f"_k_{name}", f"_v_{name}")
    return out.select(KEY, "clinic_te", "dentist_te", "treatment_te")


# ---- the feature matrix -------------------------------------------------------------

def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All visits, all months, with training-month profiles."""
    v = fe.leakage_guard(visits(spark, root))
    doctor, clinic = fitted_profiles(pr.training_rows(v))
    return mx.feature_matrix(v, doctor, clinic, aliases(spark, root))


def split_matrix(spark: SparkSession, root: str, check: bool = True) -> DataFrame:
    """(split, key, 17 features, booked length, label) for train and test."""
    v = require_rows(visits(spark, root), "visit_records") if check else visits(spark, root)
    split = sp.month_split(fe.leakage_guard(v), check=check)
    doctor, clinic = fitted_profiles(split.filter(F.col("split") == "train"))
    m = mx.feature_matrix(split, doctor, clinic, aliases(spark, root), extra=("split",))
    return m.select("split", KEY, *fe.FEATURES, "scheduled_duration_min", fe.LABEL)


def unknown_code(spark: SparkSession, root: str) -> F.Column:
    return class_encoding(spark, root).filter(F.col("class_name") == tm.UNKNOWN).select("code").scalar()


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    train = split_matrix(spark, root).filter(F.col("split") == "train")
    return st.feature_stats(train, fe.FEATURES, unknown_code(spark, root))


def fitted_lookups(train: DataFrame, al: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """What serving needs besides the model, by file name: its key column and its table."""
    doctor, clinic = fitted_profiles(train)
    return {"doctor_profile": ("entity_id", doctor), "clinic_profile": ("entity_id", clinic),
            "treatment_dict": ("class_name", tm.class_aliases(al)),
            "treatment_encoding": ("class_name", tm.class_encoding(al))}


def save_lookups(train: DataFrame, al: DataFrame, out_dir: str, allow_empty: bool = False) -> dict[str, DataFrame]:
    """Write each fitted lookup as keyed JSON and return the tables read back."""
    saved = {}
    for name, (key, fitted) in fitted_lookups(train, al).items():
        store.write_lookup(fitted, key, f"{out_dir}/{name}")
        saved[name] = store.read_lookup(train.sparkSession, f"{out_dir}/{name}", key,
                                        store.lookup_schema(fitted, key), allow_empty)
    return saved


def feature_store_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every entry of the saved lookups as read back; fails if one differs from what was fitted."""
    out_dir = out_dir or run_dir(spark, "lookups")
    train = pr.training_rows(visits(spark, root))
    saved = save_lookups(train, aliases(spark, root), out_dir)
    out = None
    for name, (key, fitted) in fitted_lookups(train, aliases(spark, root)).items():
        differing = (fitted.withColumn("_n", F.lit(1)).unionByName(saved[name].withColumn("_n", F.lit(-1)))
                     .groupBy(*fitted.columns).agg(F.sum("_n").alias("_n")).filter(F.col("_n") != 0))
        found = differing.first()
        if found is not None:
            raise ValueError(f"{name} at {out_dir} differs from the fitted table, for example in {found[key]!r}")
        entries = saved[name].withColumnRenamed(key, "entry").withColumn("artifact", F.lit(name))
        out = entries if out is None else out.unionByName(entries, allowMissingColumns=True)
    return out.select("artifact", "entry", "median_duration", "pct_long", "case_count", "position", "aliases", "code")


def write_feature_store(split: DataFrame, al: DataFrame, out_dir: str, allow_empty: bool = False) -> DataFrame:
    """Fit on the train side of ``split``, write matrices, lookups and statistics; return
    the written matrices. A side without rows is an error unless ``allow_empty``."""
    spark = split.sparkSession
    saved = save_lookups(split.filter(F.col("split") == "train"), al, out_dir, allow_empty)
    m = mx.feature_matrix(split, saved["doctor_profile"], saved["clinic_profile"], al, extra=("split",))
    m = m.select("split", KEY, *fe.FEATURES, "scheduled_duration_min", fe.LABEL)
    store.write_matrix(m, f"{out_dir}/matrix")
    written = store.read_matrix(spark, f"{out_dir}/matrix", m.schema if allow_empty else None)
    code = saved["treatment_encoding"].filter(F.col("class_name") == tm.UNKNOWN).select("code").scalar()
    by_split = None
    for side in ("train", "test"):
        rows = written.filter(F.col("split") == side)
        s = st.feature_stats(rows if allow_empty else require_rows(rows, f"{side} matrix"), fe.FEATURES, code)
        s = s.withColumn("split", F.lit(side))
        by_split = s if by_split is None else by_split.unionByName(s)
    by_split.write.mode("errorifexists").parquet(f"{out_dir}/feature_stats")
    rate = (written.filter(F.col("split") == "train")
            .agg(F.avg((F.col("treatment_class") == code).cast("double"))).first()[0]) or 0.0
    if rate > 0.10:
        log.warning("unmatched treatments in train: %.2f%% (above 10%%)", 100 * rate)
    return written


def build_feature_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split, fit on train only, write matrices, lookups and statistics; return
    the written matrices."""
    v = require_rows(visits(spark, root), "visit_records")
    al = require_rows(aliases(spark, root), "treatment_aliases")
    return write_feature_store(sp.month_split(fe.leakage_guard(v)), al, out_dir or run_dir(spark, "feature_store"))


def screened_feature_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The feature store of the visits that pass the checks of their monthly batch.

    All visits are written under ``screened`` by ``status``, quarantined ones with their
    reason, and the checks of each batch beside them. Returns the visits of both splits;
    quarantined ones have no features.
    """
    out_dir = out_dir or run_dir(spark, "screened_feature_store")
    checks = batch_expectations(spark, root)
    checks.write.mode("errorifexists").parquet(f"{out_dir}/batch_checks")
    failed = spark.read.schema(checks.schema).parquet(f"{out_dir}/batch_checks").filter("NOT passed")
    log.info("batches that fail a check: %s", [(r.batch, r.check_name, r.observed) for r in failed.collect()])

    screened = sp.quarantine(fe.leakage_guard(visits(spark, root)))
    screened.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/screened")
    screened = sp.month_split(spark.read.schema(screened.schema).parquet(f"{out_dir}/screened"), check=False)
    stored = write_feature_store(screened.filter(F.col("status") == "stored").drop("status", "reason"),
                                 aliases(spark, root), out_dir, allow_empty=True)
    held = screened.filter(F.col("status") == "quarantined").select(KEY, "split", "status", "reason")
    out = stored.withColumns({"status": F.lit("stored"), "reason": F.lit(None).cast("string")})
    return out.unionByName(held, allowMissingColumns=True).select(
        KEY, "split", "status", "reason", *fe.FEATURES, "scheduled_duration_min", fe.LABEL)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return st.top_values(visits(spark, root), ("treatment", "tooth_no", "surfaces", "clinic_pseudo_id",
                                               "dentist_pseudo_id"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    labelled = fe.duration_class(visits(spark, root))
    return st.class_distribution(labelled, "duration_class", by=("appt_year_month",)).select(
        "appt_year_month", "duration_class", "rows", "share")


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    return st.column_summary(visits(spark, root), ("total_amount", "scheduled_duration_min", "checkin_delay_min",
                                                   "tx_record_offset_min", "receipt_offset_min",
                                                   "appointment_rank_in_day"))


def label_correlation(spark: SparkSession, root: str) -> DataFrame:
    m = feature_matrix(spark, root)
    train = (m.join(visits(spark, root).select(KEY, "appt_year_month"), KEY)
             .filter((F.col("appt_year_month") <= pr.TRAIN_MAX_MONTH) & F.col("scheduled_duration_min").isNotNull()))
    return st.label_correlation(train, fe.FEATURES, "scheduled_duration_min")


def batch_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly batch: treatment null rate, booked lengths in range, and the
    shift of the no-dentist share against the training months."""
    v = visits(spark, root)
    base = pr.training_rows(v).agg(F.avg(F.col("dentist_pseudo_id").isNull().cast("double"))).scalar()
    dur = F.col("scheduled_duration_min")
    g = v.groupBy(F.col("appt_year_month").alias("batch")).agg(
        F.avg(F.col("treatment").isNull().cast("double")).alias("treatment_null_rate"),
        F.coalesce(F.avg(F.when(dur.isNotNull(), dur.between(5, 180).cast("double"))), F.lit(1.0))
        .alias("duration_in_range"),
        (F.avg(F.col("dentist_pseudo_id").isNull().cast("double")) - base).alias("dentist_null_rate_shift"))
    long = g.unpivot(["batch"], ["treatment_null_rate", "duration_in_range", "dentist_null_rate_shift"],
                     "check_name", "observed")
    c, o = F.col("check_name"), F.col("observed")
    passed = (F.when(c == "treatment_null_rate", o <= 0.02).when(c == "duration_in_range", o == 1.0)
              .otherwise(o <= 0.05))
    severity = F.when(c == "dentist_null_rate_shift", "warning").otherwise("error")
    return long.select("batch", "check_name", o.cast("double").alias("observed"), passed.alias("passed"),
                       severity.alias("severity"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------

_SLOT = """CASE WHEN {c} IS NULL THEN NULL WHEN {c} <= 15 THEN 15 WHEN {c} <= 30 THEN 30 WHEN {c} <= 45 THEN 45
           WHEN {c} <= 60 THEN 60 WHEN {c} <= 90 THEN 90 ELSE 105 END"""

MONTH_SPLIT_SQL = """
SELECT appointment_pseudo_id, appt_year_month,
       CASE WHEN appt_year_month <= '2025-02' THEN 'train' ELSE 'test' END AS split
FROM visit_records WHERE appt_year_month <= '2025-02' OR appt_year_month = '2025-04'
"""

ALIAS_LOOKUP_SQL = r"""
SELECT lower(regexp_replace(alias, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS alias_key,
       arg_max(class_name, (class_order, alias_order)) AS class_name,
       arg_min(class_order, (class_order, alias_order)) AS position_class,
       arg_min(alias_order, (class_order, alias_order)) AS position_alias
FROM treatment_aliases WHERE alias IS NOT NULL GROUP BY 1
"""

CLASS_ENCODING_SQL = """
SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::BIGINT AS code
FROM (SELECT DISTINCT class_name FROM treatment_aliases)
"""

DURATION_CLASS_SQL = f"""
SELECT appointment_pseudo_id, scheduled_duration_min, {_SLOT.format(c='scheduled_duration_min')} AS duration_class
FROM visit_records
"""

_PROFILE = """
  SELECT {key} AS entity_id, quantile_cont(scheduled_duration_min, 0.5) AS median_duration,
         count(*) FILTER (WHERE scheduled_duration_min >= 60) / count(*) AS pct_long, count(*) AS case_count
  FROM visit_records WHERE appt_year_month <= '2025-02' {filt} GROUP BY 1 HAVING count(*) >= 30
  UNION ALL
  SELECT '__global__', quantile_cont(scheduled_duration_min, 0.5),
         count(*) FILTER (WHERE scheduled_duration_min >= 60) / count(*), count(*)
  FROM visit_records WHERE appt_year_month <= '2025-02'"""

DOCTOR_PROFILE_SQL = _PROFILE.format(key="dentist_pseudo_id",
                                     filt="AND has_dentist_id = 1 AND dentist_pseudo_id IS NOT NULL")
CLINIC_PROFILE_SQL = _PROFILE.format(key="clinic_pseudo_id", filt="AND clinic_pseudo_id IS NOT NULL")

PROFILE_LOOKUP_SQL = f"""
WITH d AS ({DOCTOR_PROFILE_SQL}), c AS ({CLINIC_PROFILE_SQL}),
dg AS (SELECT * FROM d WHERE entity_id = '__global__'), cg AS (SELECT * FROM c WHERE entity_id = '__global__')
SELECT v.appointment_pseudo_id,
       CASE WHEN v.has_dentist_id = 1 AND d.entity_id IS NOT NULL THEN d.median_duration ELSE dg.median_duration END
         AS doctor_median_duration,
       CASE WHEN v.has_dentist_id = 1 AND d.entity_id IS NOT NULL THEN d.pct_long ELSE dg.pct_long END AS doctor_pct_long,
       CASE WHEN v.has_dentist_id = 1 AND d.entity_id IS NOT NULL THEN 'entity' ELSE 'global' END AS doctor_source,
       coalesce(c.median_duration, cg.median_duration) AS clinic_median_duration,
       coalesce(c.pct_long, cg.pct_long) AS clinic_pct_long,
       CASE WHEN c.entity_id IS NOT NULL THEN 'entity' ELSE 'global' END AS clinic_source
FROM visit_records v
LEFT JOIN d ON d.entity_id = v.dentist_pseudo_id AND d.entity_id <> '__global__'
LEFT JOIN c ON c.entity_id = v.clinic_pseudo_id AND c.entity_id <> '__global__'
CROSS JOIN dg CROSS JOIN cg
WHERE v.appt_year_month = '2025-04'
"""

PROFILE_COVERAGE_SQL = f"""
WITH p AS ({PROFILE_LOOKUP_SQL})
SELECT v.clinic_pseudo_id, count(*) AS visits, count(*) FILTER (WHERE v.has_dentist_id = 1) AS with_dentist,
       count(*) FILTER (WHERE p.doctor_source = 'entity') AS profiled,
       (count(*) - count(*) FILTER (WHERE p.doctor_source = 'entity')) / count(*) AS fallback_share
FROM visit_records v JOIN p USING (appointment_pseudo_id) GROUP BY 1
"""

CLINIC_SLOT_OUTLOOK_SQL = f"""
WITH c AS ({CLINIC_PROFILE_SQL}),
t AS (SELECT clinic_pseudo_id, {_SLOT.format(c='scheduled_duration_min')} AS duration_class
      FROM visit_records WHERE appt_year_month = '2025-04'),
g AS (SELECT clinic_pseudo_id, duration_class, count(*) AS rows FROM t GROUP BY 1, 2)
SELECT g.clinic_pseudo_id, g.duration_class, g.rows,
       g.rows / sum(g.rows) OVER (PARTITION BY g.clinic_pseudo_id) AS share,
       coalesce(c.median_duration, (SELECT median_duration FROM c WHERE entity_id = '__global__'))
         AS clinic_median_duration,
       CASE WHEN c.entity_id IS NOT NULL THEN 'entity' ELSE 'global' END AS source
FROM g LEFT JOIN c ON c.entity_id = g.clinic_pseudo_id AND c.entity_id <> '__global__'
"""

TOP_VALUES_SQL = """
WITH l AS (UNPIVOT (SELECT treatment, tooth_no, surfaces, clinic_pseudo_id, dentist_pseudo_id FROM visit_records)
           ON treatment, tooth_no, surfaces, clinic_pseudo_id, dentist_pseudo_id INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, rank::INT AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM c)
WHERE rank <= 5
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT appt_year_month, {_SLOT.format(c='scheduled_duration_min')} AS duration_class, count(*) AS rows
           FROM visit_records GROUP BY 1, 2)
SELECT *, rows / sum(rows) OVER (PARTITION BY appt_year_month) AS share FROM g
"""

COLUMN_SUMMARY_SQL = """
WITH l AS (
  SELECT 'total_amount' AS column_name, total_amount::DOUBLE AS v FROM visit_records
  UNION ALL SELECT 'scheduled_duration_min' AS column_name, scheduled_duration_min::DOUBLE AS v FROM visit_records
  UNION ALL SELECT 'checkin_delay_min' AS column_name, checkin_delay_min::DOUBLE AS v FROM visit_records
  UNION ALL SELECT 'tx_record_offset_min' AS column_name, tx_record_offset_min::DOUBLE AS v FROM visit_records
  UNION ALL SELECT 'receipt_offset_min' AS column_name, receipt_offset_min::DOUBLE AS v FROM visit_records
  UNION ALL SELECT 'appointment_rank_in_day' AS column_name, appointment_rank_in_day::DOUBLE AS v FROM visit_records)
SELECT column_name, count(v) AS count, count(*) - count(v) AS nulls, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY 1
"""

BALANCED_WEIGHTS_SQL = f"""
WITH g AS (SELECT {_SLOT.format(c='scheduled_duration_min')} AS duration_class, count(*) AS rows
           FROM visit_records WHERE appt_year_month <= '2025-02' AND scheduled_duration_min IS NOT NULL GROUP BY 1)
SELECT duration_class, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM g
"""

LABEL_CODEC_SQL = f"""
WITH d AS (SELECT DISTINCT {_SLOT.format(c='scheduled_duration_min')} AS duration_class FROM visit_records)
SELECT duration_class, CASE duration_class WHEN 15 THEN 0 WHEN 30 THEN 1 WHEN 45 THEN 2 WHEN 60 THEN 3
                                           WHEN 90 THEN 4 WHEN 105 THEN 5 END AS label_index,
       duration_class AS decoded
FROM d
"""

TARGET_ENCODING_SQL = """
WITH t AS (SELECT * FROM visit_records WHERE appt_year_month <= '2025-02' AND scheduled_duration_min IS NOT NULL),
g AS (SELECT avg(scheduled_duration_min) AS m FROM t),
c AS (SELECT clinic_pseudo_id k, avg(scheduled_duration_min) m FROM t GROUP BY 1),
d AS (SELECT dentist_pseudo_id k, avg(scheduled_duration_min) m FROM t GROUP BY 1),
x AS (SELECT treatment k, avg(scheduled_duration_min) m FROM t GROUP BY 1)
SELECT v.appointment_pseudo_id, coalesce(c.m, g.m) AS clinic_te, coalesce(d.m, g.m) AS dentist_te,
       coalesce(x.m, g.m) AS treatment_te
FROM visit_records v CROSS JOIN g
LEFT JOIN c ON c.k IS NOT DISTINCT FROM v.clinic_pseudo_id
LEFT JOIN d ON d.k IS NOT DISTINCT FROM v.dentist_pseudo_id
LEFT JOIN x ON x.k IS NOT DISTINCT FROM v.treatment
"""

BATCH_EXPECTATIONS_SQL = """
WITH b AS (SELECT avg((dentist_pseudo_id IS NULL)::DOUBLE) AS base FROM visit_records WHERE appt_year_month <= '2025-02'),
g AS (SELECT appt_year_month AS batch, avg((treatment IS NULL)::DOUBLE) AS treatment_null_rate,
             coalesce(avg((scheduled_duration_min BETWEEN 5 AND 180)::DOUBLE), 1.0) AS duration_in_range,
             avg((dentist_pseudo_id IS NULL)::DOUBLE) - (SELECT base FROM b) AS dentist_null_rate_shift
      FROM visit_records GROUP BY 1)
SELECT batch, 'treatment_null_rate' AS check_name, treatment_null_rate AS observed,
       treatment_null_rate <= 0.02 AS passed, 'error' AS severity FROM g
UNION ALL SELECT batch, 'duration_in_range', duration_in_range, duration_in_range = 1.0, 'error' FROM g
UNION ALL SELECT batch, 'dentist_null_rate_shift', dentist_null_rate_shift, dentist_null_rate_shift <= 0.05, 'warning' FROM g
"""

TOOTH_FEATURES_SQL = r"""
SELECT appointment_pseudo_id, (tooth_no IS NOT NULL)::INT AS has_tooth_no,
       CASE WHEN tooth_no IS NULL THEN 0
            WHEN lower(regexp_replace(tooth_no, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) IN ('full mouth', 'upper', 'lower') THEN 0
            ELSE len(list_filter(string_split(tooth_no, ','), lambda x: regexp_replace(x, '[\s\x{00A0}]', '', 'g') <> '')) END::INT
         AS tooth_count,
       coalesce((lower(regexp_replace(tooth_no, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) IN ('full mouth', 'upper', 'lower'))::INT, 0)
         AS is_area_treatment
FROM visit_records
"""

SURFACE_COUNT_SQL = """
SELECT appointment_pseudo_id, coalesce(len(string_split(surfaces, ',')), 0)::INT AS surface_count FROM visit_records
"""

SENTINEL_FILL_SQL = """
SELECT appointment_pseudo_id, CASE WHEN appt_hour_bucket = 0 THEN -1 ELSE appt_hour_bucket END AS appt_hour_bucket,
       CASE WHEN has_dentist_id = 0 OR appointment_rank_in_day IS NULL THEN 0 ELSE appointment_rank_in_day END
         AS appointment_rank_in_day, is_first_case, has_dentist_id
FROM visit_records
"""

ENTITY_CATALOG_SQL = f"""
SELECT 'dentist' AS kind, entity_id, entity_id AS label, NULL::BIGINT AS code, case_count
FROM ({DOCTOR_PROFILE_SQL}) WHERE entity_id <> '__global__'
UNION ALL
SELECT 'clinic', entity_id, entity_id, NULL, case_count FROM ({CLINIC_PROFILE_SQL}) WHERE entity_id <> '__global__'
UNION ALL
SELECT 'class', class_name,
       array_to_string(list_transform(string_split(replace(class_name, '_', ' '), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' '),
       code, NULL FROM ({CLASS_ENCODING_SQL})
"""
