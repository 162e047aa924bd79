"""Jobs on the prediction log, outcomes and gauges: labelled quality, drift,
input completeness, the monitoring snapshot, history, alerts and promotion."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.functions import slots as sl
from chairtime.operators import alerts as al
from chairtime.operators import drift as dr
from chairtime.operators import evaluation as ev
from chairtime.operators import features as fe
from chairtime.operators import joint_drift as jd
from chairtime.operators import monitoring as mo
from chairtime.operators import profiles as pr
from chairtime.operators import scoring as sc
from chairtime.operators import stats as st
from chairtime.plans import feature_store as fs
from chairtime.plans import models as md
from chairtime.plans import verdict_rules as vr
from chairtime.session import attempt_name, run_dir, shared_dir
from chairtime.sources.tables import read_table

BASELINES = {"macro_f1_baseline": 0.4059, "underestimation_rate_baseline": 0.0961}
CHAMPION = "v2.3.0"
CHALLENGER = "v2.4.0-rc1"


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def outcome_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outcome_events")


def record_outcomes(spark: SparkSession, root: str) -> DataFrame:
    out = sc.attach_outcomes(prediction_log(spark, root), outcome_events(spark, root))
    return out.select("id", "request_id", "predicted_slot", "model_version", "actual_duration", "completed_at",
                      "outcome_count")


def orphan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    out = sc.orphan_outcomes(prediction_log(spark, root), outcome_events(spark, root))
    return out.select("arrival_seq", "request_id", "actual_duration", "completed_at")


def labelled_slots(spark: SparkSession, root: str) -> DataFrame:
    """Labelled log rows with the actual duration binned to the ceiling slot."""
    lab = mo.labelled(prediction_log(spark, root), outcome_events(spark, root))
    return lab.withColumn("actual_slot", sl.slot_ceiling("actual_duration"))


def slot_metrics(spark: SparkSession, root: str) -> DataFrame:
    out = ev.slot_metrics(labelled_slots(spark, root), "actual_slot", "predicted_slot", by=("model_version",),
                          with_all=True, all_col="model_version")
    return out.select("model_version", "rows", "accuracy", "macro_f1", "weighted_f1", "mae", "under_rate")


def quality_by_version_month(spark: SparkSession, root: str) -> DataFrame:
    lab = labelled_slots(spark, root).withColumn(
        "month", F.date_format(F.try_to_timestamp(F.col("request_ts")), "yyyy-MM"))
    out = ev.slot_metrics(lab, "actual_slot", "predicted_slot", by=("model_version", "month"))
    return out.select("model_version", "month", "rows", "accuracy", "macro_f1", "mae", "under_rate")


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.class_report(labelled_slots(spark, root), "actual_slot", "predicted_slot")


def live_quality(spark: SparkSession, root: str) -> DataFrame:
    return mo.live_quality(prediction_log(spark, root), outcome_events(spark, root))


def log_counts(spark: SparkSession, root: str) -> DataFrame:
    return mo.log_counts(prediction_log(spark, root), outcome_events(spark, root))


def input_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    return mo.input_missing_rate(prediction_log(spark, root))


def live_features(spark: SparkSession, root: str) -> DataFrame:
    return dr.live_features(prediction_log(spark, root))


def reference_counts(spark: SparkSession, root: str, features=fe.FEATURES) -> DataFrame:
    return dr.value_counts(md.train_matrix(spark, root), features)


def live_counts(spark: SparkSession, root: str, features=fe.FEATURES) -> DataFrame:
    return dr.value_counts(live_features(spark, root), features)


def _with_all(df: DataFrame, features, fill: dict) -> DataFrame:
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(df, "feature", "left").na.fill(fill)


def psi_discrete(spark: SparkSession, root: str) -> DataFrame:
    feats = dr.DISCRETE_FEATURES
    out = dr.psi_discrete(reference_counts(spark, root, feats), live_counts(spark, root, feats))
    out = out.select("feature", "psi", F.col("values").cast("long").alias("values"))
    return _with_all(out, feats, {"psi": 0.0, "values": 0})


def psi_quantile(spark: SparkSession, root: str) -> DataFrame:
    feats = dr.QUANTILE_FEATURES
    out = dr.psi_quantile(reference_counts(spark, root, feats), live_counts(spark, root, feats))
    out = out.select("feature", "psi", "edges", "live_dropped")
    return _with_all(out, feats, {"psi": 0.0, "live_dropped": 0})


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.feature_drift(reference_counts(spark, root), live_counts(spark, root))


def rolling_psi_7d(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per UTC day of the log's span, drift of the live rows of the last 7 days.

    Live counts are taken per (day, feature, value) once, then each day's counts
    are added to the 7 windows that contain it (an explode of the count table),
    so no row is read more than once.
    """
    log = prediction_log(spark, root).withColumn(
        "day", F.to_date(F.try_to_timestamp(F.col("request_ts"))))
    live = dr.live_features(log, keep=("id", "day"))
    daily = dr.value_counts(live, fe.FEATURES, by=("day",))
    windows = (daily.withColumn("day", F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))))
               .groupBy("day", "feature", "value").agg(F.sum("n").alias("n")))
    span = log.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    windows = windows.join(grid, "day", "left_semi")
    out = dr.feature_drift(reference_counts(spark, root), windows, by=("day",), live_groups=grid)
    return out.select("day", "feature", "psi", "method", "live_rows")


def sentinel_rates(spark: SparkSession, root: str) -> DataFrame:
    live = live_features(spark, root)
    stats = st.feature_stats(md.train_matrix(spark, root), fe.FEATURES, fs.unknown_code(spark, root))
    return mo.sentinel_rates(live, fs.unknown_code(spark, root), stats)


def snapshot_of(spark: SparkSession, root: str, log: DataFrame, outcomes: DataFrame,
                baselines: dict | None = None) -> DataFrame:
    """The monitoring snapshot of a given log and outcome table against the
    training reference under ``root``."""
    live = dr.live_features(log)
    drift = dr.feature_drift(reference_counts(spark, root), dr.value_counts(live, fe.FEATURES))
    drift = dr.drift_of_each(drift, [] if live.isEmpty() else fe.FEATURES)
    shares = st.class_distribution(log, "predicted_slot").select("predicted_slot", "share")
    train_stats = st.feature_stats(md.train_matrix(spark, root), fe.FEATURES, fs.unknown_code(spark, root))
    sentinels = mo.sentinel_rates(live, fs.unknown_code(spark, root), train_stats)
    return mo.monitoring_snapshot(drift, mo.input_missing_rate(log), sentinels, mo.live_quality(log, outcomes),
                                  mo.log_counts(log, outcomes), shares, baselines or BASELINES)


def refresh_monitoring(spark: SparkSession, root: str, baselines: dict | None = None,
                       out_path: str | None = None) -> DataFrame:
    """The whole monitoring snapshot as (metric, label, value) rows. It is written to a
    folder of its own under ``out_path`` with its computation time ``as_of``; the one with
    the latest is the current snapshot."""
    snap = snapshot_of(spark, root, prediction_log(spark, root), outcome_events(spark, root), baselines)
    path = f"{out_path or f'{shared_dir(spark)}/monitoring/snapshots'}/{attempt_name()}"
    snap.withColumn("as_of", F.lit(datetime.now(timezone.utc))).write.parquet(path)
    return spark.read.schema(snap.schema).parquet(path)


def alert_rules(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_rules(refresh_monitoring(spark, root))


def gauges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gauge_samples")


def alert_hold(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_hold(gauges(spark, root)).select("instance", "metric", "label", "sampled_at", "state",
                                                     "run_start")


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_episodes(gauges(spark, root))


def metric_history(spark: SparkSession, root: str) -> DataFrame:
    return mo.metric_history(prediction_log(spark, root), outcome_events(spark, root))


class GateFailed(RuntimeError):
    """The candidate's live macro F1 fell too far below the recorded baseline."""


def regression_gate(spark: SparkSession, root: str, version: str = CHALLENGER,
                    baseline_f1: float = 0.4059, require_pass: bool = True) -> DataFrame:
    """The gate row for ``version``. The run fails when the gate does not pass, which stops
    a retraining pipeline; without ``require_pass`` the row only says so."""
    metrics = ev.slot_metrics(labelled_slots(spark, root), "actual_slot", "predicted_slot", by=("model_version",))
    gate = ev.regression_gate(metrics, version, baseline_f1)
    if require_pass:
        row = gate.first()
        if not row.passed:
            raise GateFailed(f"{version}: macro F1 {row.macro_f1:.4f} is more than 0.05 below {baseline_f1}")
    return gate


def select_champion(spark: SparkSession, root: str, champion: str = CHAMPION,
                    challenger: str = CHALLENGER, out_dir: str | None = None) -> DataFrame:
    """Champion/challenger comparison on labelled log rows; the comparison and
    decision are written as a record with both version names and the time."""
    metrics = ev.slot_metrics(labelled_slots(spark, root), "actual_slot", "predicted_slot", by=("model_version",))
    decision = ev.champion_challenger(metrics, champion, challenger)
    out_dir = out_dir or run_dir(spark, "select_champion")
    (decision.withColumn("champion", F.lit(champion)).withColumn("challenger", F.lit(challenger))
     .withColumn("decided_at", F.current_timestamp())
     .write.mode("errorifexists").json(f"{out_dir}/decision"))
    return spark.read.schema(decision.schema).json(f"{out_dir}/decision").select(*decision.columns)


def output_drift(spark: SparkSession, root: str, flag_pp: float = 8.0) -> DataFrame:
    train = fe.duration_class(pr.training_rows(fs.visits(spark, root))).filter(F.col(fe.LABEL).isNotNull())
    t = st.class_distribution(train, fe.LABEL).select(F.col(fe.LABEL).alias("slot"), F.col("share").alias("train_share"))
    l = st.class_distribution(prediction_log(spark, root), "predicted_slot").select(
        F.col("predicted_slot").alias("slot"), F.col("share").alias("live_share"))
    out = t.join(l, "slot", "full_outer").na.fill(0.0, ["train_share", "live_share"])
    out = out.withColumn("shift_pp", 100 * (F.col("live_share") - F.col("train_share")))
    return out.withColumn("flagged", F.abs("shift_pp") > flag_pp).select(
        F.col("slot").cast("int").alias("slot"), "train_share", "live_share", "shift_pp", "flagged")


def multivariate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of all features together between training and the 30 days up to the log's last
    day, and up to every seventh day before it."""
    log = prediction_log(spark, root).withColumn("day", F.to_date("request_ts")).filter(F.col("day").isNotNull())
    first, last = log.agg(F.min("day"), F.max("day")).first()
    ref = fs.split_matrix(spark, root).filter(F.col("split") == "train").withColumnRenamed(fs.KEY, "key")
    live = dr.live_features(log, keep=("id", "day")).withColumnRenamed("id", "key")
    return jd.joint_drift(ref, live, fe.FEATURES, jd.window_ends(first, last) if last else [])


def long_case_underestimation(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    lab = mo.labelled(prediction_log(spark, root), outcome_events(spark, root))
    ts = F.try_to_timestamp(F.col("request_ts"))
    latest = prediction_log(spark, root).agg(F.max(F.try_to_timestamp(F.col("request_ts")))).scalar()
    recent = lab.filter(ts >= latest - F.make_dt_interval(days=F.lit(days)))
    recent = recent.withColumn("actual_slot", sl.long_case_slot("actual_duration"))
    long = recent.filter(F.col("actual_slot").isin(*sl.LONG_CASE_SLOTS))

    def summary(df, by):
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias("long_rows"),
                                   F.count_if(F.col("predicted_slot") < F.col("actual_slot")).alias("under_rows"))

    per = summary(long, ("model_version",))
    versions = recent.select("model_version").distinct()
    per = versions.join(per, [versions["model_version"].eqNullSafe(per["model_version"])], "left") \
        .select(versions["model_version"], "long_rows", "under_rows")
    overall = summary(long, ()).withColumn("model_version", F.lit(ev.ALL))
    out = per.unionByName(overall.select("model_version", "long_rows", "under_rows")).na.fill(0, ["long_rows", "under_rows"])
    return out.withColumn("rate", F.when(F.col("long_rows") > 0, F.col("under_rows") / F.col("long_rows")))


def retrain_verdict(spark: SparkSession, root: str, baseline_f1: float = 0.4059) -> DataFrame:
    return vr.retrain_verdict(
        validated=md.validate_requests(spark, root),
        long_under=long_case_underestimation(spark, root),
        metrics=slot_metrics(spark, root),
        output=output_drift(spark, root),
        drift=feature_drift(spark, root),
        baseline_f1=baseline_f1)


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------

_LATEST = """
  SELECT request_id, arg_max(actual_duration, arrival_seq) AS actual_duration,
         arg_max(completed_at, arrival_seq) AS completed_at, count(*) AS outcome_count
  FROM outcome_events GROUP BY 1"""

RECORD_OUTCOMES_SQL = f"""
SELECT l.id, l.request_id, l.predicted_slot, l.model_version, o.actual_duration, o.completed_at,
       coalesce(o.outcome_count, 0) AS outcome_count
FROM prediction_log l LEFT JOIN ({_LATEST}) o ON o.request_id = l.request_id
"""

ORPHAN_OUTCOMES_SQL = """
SELECT arrival_seq, request_id, actual_duration, completed_at FROM outcome_events o
WHERE NOT EXISTS (SELECT 1 FROM prediction_log l WHERE l.request_id = o.request_id)
"""

LOG_COUNTS_SQL = """
SELECT count(*) AS predictions_total,
       count(*) FILTER (WHERE request_id IN (SELECT request_id FROM outcome_events)) AS labeled_total
FROM prediction_log
"""

_LABELLED = f"""
  SELECT l.*, o.actual_duration,
         CASE WHEN o.actual_duration <= 15 THEN 15 WHEN o.actual_duration <= 30 THEN 30
              WHEN o.actual_duration <= 45 THEN 45 WHEN o.actual_duration <= 60 THEN 60
              WHEN o.actual_duration <= 90 THEN 90 ELSE 105 END AS actual_slot
  FROM prediction_log l JOIN ({_LATEST}) o ON o.request_id = l.request_id"""

CLASS_REPORT_SQL = f"""
WITH lab AS ({_LABELLED}),
cls AS (SELECT actual_slot AS c FROM lab UNION SELECT predicted_slot FROM lab),
pc AS (SELECT c, (SELECT count(*) FROM lab WHERE actual_slot = c AND predicted_slot = c) AS tp,
              (SELECT count(*) FROM lab WHERE predicted_slot = c) AS np,
              (SELECT count(*) FROM lab WHERE actual_slot = c) AS support FROM cls),
m AS (SELECT c, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support FROM pc),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT CAST(c AS VARCHAR) AS slot, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""

OUTPUT_DRIFT_SQL = """
WITH t AS (SELECT CASE WHEN scheduled_duration_min <= 15 THEN 15 WHEN scheduled_duration_min <= 30 THEN 30
                       WHEN scheduled_duration_min <= 45 THEN 45 WHEN scheduled_duration_min <= 60 THEN 60
                       WHEN scheduled_duration_min <= 90 THEN 90 ELSE 105 END AS slot, count(*) AS n
           FROM visit_records WHERE appt_year_month <= '2025-02' AND scheduled_duration_min IS NOT NULL GROUP BY 1),
ts AS (SELECT slot, n / sum(n) OVER () AS train_share FROM t),
ls AS (SELECT predicted_slot AS slot, count(*) / sum(count(*)) OVER () AS live_share FROM prediction_log GROUP BY 1)
SELECT coalesce(ts.slot, ls.slot)::INT AS slot, coalesce(train_share, 0.0) AS train_share,
       coalesce(live_share, 0.0) AS live_share,
       100 * (coalesce(live_share, 0.0) - coalesce(train_share, 0.0)) AS shift_pp,
       abs(100 * (coalesce(live_share, 0.0) - coalesce(train_share, 0.0))) > 8 AS flagged
FROM ts FULL OUTER JOIN ls ON ts.slot = ls.slot
"""
