"""Entity profiles (typical booked length and long-visit share per dentist or
clinic), their lookup with a global fallback, day ranks and older per-branch
features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.operators.common import spread_key

GLOBAL_ID = "__global__"
MIN_CASES = 30
LONG_MINUTES = 60
TRAIN_MAX_MONTH = "2025-02"
TEST_MONTH = "2025-04"


def training_rows(visits: DataFrame, train_max: str = TRAIN_MAX_MONTH) -> DataFrame:
    return visits.filter(F.col("appt_year_month") <= train_max)


def _profile(train: DataFrame, key: F.Column, min_cases: int, long_minutes: int,
             duration: str, approx: bool = False) -> DataFrame:
    """One pass: ``rollup`` gives each entity's group and the global group at once.

    The exact median keeps a value -> count map per group (booked lengths have few
    distinct values), so it combines map-side and does not buffer a group's rows.
    """
    dur = F.col(duration)
    median = (F.percentile_approx(dur, 0.5, 10000) if approx else F.median(dur)).cast("double")
    stats = (train.select(key.alias("_entity"), dur.alias(duration))
             .rollup("_entity")
             .agg(median.alias("median_duration"),
                  F.count(F.lit(1)).alias("case_count"),
                  F.count_if(dur >= long_minutes).alias("_long"),
                  F.grouping("_entity").alias("_g")))
    stats = stats.withColumn("pct_long", F.try_divide(F.col("_long").cast("double"), F.col("case_count")))
    entities = stats.filter((F.col("_g") == 0) & F.col("_entity").isNotNull()
                            & (F.col("case_count") >= min_cases))
    overall = stats.filter(F.col("_g") == 1).withColumn("_entity", F.lit(GLOBAL_ID))
    return (entities.unionByName(overall)
            .select(F.col("_entity").alias("entity_id"), "median_duration", "pct_long", "case_count"))


def doctor_profile(train: DataFrame, min_cases: int = MIN_CASES, long_minutes: int = LONG_MINUTES,
                   duration: str = "scheduled_duration_min", approx: bool = False) -> DataFrame:
    """Per dentist over rows with ``has_dentist_id = 1``; the global row covers all rows."""
    key = F.when(F.col("has_dentist_id") == 1, F.col("dentist_pseudo_id"))
    return _profile(train, key, min_cases, long_minutes, duration, approx)


def clinic_profile(train: DataFrame, min_cases: int = MIN_CASES, long_minutes: int = LONG_MINUTES,
                   duration: str = "scheduled_duration_min") -> DataFrame:
    """Per clinic, no row filter; null clinics count only towards the global row."""
    return _profile(train, F.col("clinic_pseudo_id"), min_cases, long_minutes, duration)


def global_value(profile: DataFrame, column: str) -> F.Column:
    """The global row's ``column`` as a scalar subquery (no cross join)."""
    return profile.filter(F.col("entity_id") == GLOBAL_ID).select(column).scalar()


def profile_lookup(df: DataFrame, profile: DataFrame, key: str, prefix: str,
                   gate: F.Column | None = None) -> DataFrame:
    """Attach ``{prefix}_median_duration``, ``{prefix}_pct_long`` and
    ``{prefix}_source``: the entity's row when the gate holds and the entity has a
    profile, otherwise the global row."""
    entities = profile.filter(F.col("entity_id") != GLOBAL_ID).select(
        F.col("entity_id").alias(f"_{prefix}_id"),
        F.col("median_duration").alias(f"_{prefix}_md"),
        F.col("pct_long").alias(f"_{prefix}_pl"))
    keyed = spread_key(df, key, f"_{prefix}_key")
    joined = keyed.join(entities, F.col(f"_{prefix}_key") == F.col(f"_{prefix}_id"), "left").drop(f"_{prefix}_key")
    hit = F.col(f"_{prefix}_id").isNotNull()
    if gate is not None:
        hit = hit & F.coalesce(gate, F.lit(False))
    return (joined
            .withColumn(f"{prefix}_median_duration",
                        F.when(hit, F.col(f"_{prefix}_md")).otherwise(global_value(profile, "median_duration")))
            .withColumn(f"{prefix}_pct_long",
                        F.when(hit, F.col(f"_{prefix}_pl")).otherwise(global_value(profile, "pct_long")))
            .withColumn(f"{prefix}_source", F.when(hit, "entity").otherwise("global"))
            .drop(f"_{prefix}_id", f"_{prefix}_md", f"_{prefix}_pl"))


def attach_profiles(df: DataFrame, doctor: DataFrame, clinic: DataFrame) -> DataFrame:
    out = profile_lookup(df, doctor, "dentist_pseudo_id", "doctor", gate=F.col("has_dentist_id") == 1)
    return profile_lookup(out, clinic, "clinic_pseudo_id", "clinic")


def rank_in_day(df: DataFrame, entity: str, ts: str, tie: str) -> DataFrame:
    """1-based rank within (entity, date of ts) by ts then ``tie``.

    Rows without an entity or time get rank null and first case 0. In the window each
    of them has a key of its own, so that the many rows without a dentist do not form
    one giant window partition.
    """
    ok = F.col(entity).isNotNull() & F.col(ts).isNotNull()
    alone = F.concat(F.lit("\u0000"), F.xxhash64(tie).cast("string"))
    w = Window.partitionBy(F.when(ok, F.col(entity).cast("string")).otherwise(alone), F.to_date(ts)).orderBy(ts, tie)
    out = df.withColumn("appointment_rank_in_day", F.when(ok, F.row_number().over(w)).cast("int"))
    return (out.withColumn("has_dentist_id", F.col(entity).isNotNull().cast("int"))
               .withColumn("is_first_case", F.coalesce((F.col("appointment_rank_in_day") == 1).cast("int"), F.lit(0))))


def first_case_flag(df: DataFrame, key: str, ts: str, tie=("export_file", "export_row")) -> DataFrame:
    """1 for the earliest ``ts`` per (key, date), ties by ``tie``; else 0."""
    ok = F.col(key).isNotNull() & F.col(ts).isNotNull()
    w = Window.partitionBy(key, F.to_date(ts)).orderBy(ts, *tie)
    first = df.filter(ok).withColumn("is_first_case", (F.row_number().over(w) == 1).cast("int"))
    return first.unionByName(df.filter(~ok).withColumn("is_first_case", F.lit(0)))


def group_median_feature(df: DataFrame, key: str, value: str, out: str,
                         fit: DataFrame | None = None) -> DataFrame:
    """Each row gets the median ``value`` of its ``key`` group (computed on ``fit``,
    default the input); a null key gets the overall median."""
    fit = df if fit is None else fit
    medians = (fit.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(F.median(value).alias("_gm")).withColumnRenamed(key, "_gk"))
    overall = fit.agg(F.median(value)).scalar()
    joined = df.join(medians, df[key] == F.col("_gk"), "left")
    return (joined.withColumn(out, F.when(F.col(key).isNull(), overall).otherwise(F.col("_gm")).cast("double"))
            .drop("_gk", "_gm"))


def entity_catalog(doctor: DataFrame, clinic: DataFrame, encoding: DataFrame) -> DataFrame:
    """Known dentists, clinics and classes for pick lists (global row excluded)."""
    def kind(profile, name):
        return profile.filter(F.col("entity_id") != GLOBAL_ID).select(
            F.lit(name).alias("kind"), "entity_id", F.col("entity_id").alias("label"),
            F.lit(None).cast("long").alias("code"), "case_count")
    classes = encoding.select(F.lit("class").alias("kind"), F.col("class_name").alias("entity_id"),
                              F.initcap(F.replace(F.col("class_name"), F.lit("_"), F.lit(" "))).alias("label"),
                              "code", F.lit(None).cast("long").alias("case_count"))
    return kind(doctor, "dentist").unionByName(kind(clinic, "clinic")).unionByName(classes)
