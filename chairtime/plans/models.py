"""Training, importance, pruning, gating and batch scoring jobs.

The train/test matrices and fitted boosters are stored under the shared folder
keyed by a fingerprint of the inputs and settings, so the jobs that need the
same model (importance, pruning, scoring) fit it once.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairtime.operators import evaluation as ev
from chairtime.operators import features as fe
from chairtime.operators import matrix as mx
from chairtime.operators import profiles as pr
from chairtime.operators import scoring as sc
from chairtime.operators import splits as sp
from chairtime.operators import training as tr
from chairtime.operators.common import require_rows
from chairtime.plans import feature_store as fs
from chairtime.session import attempt_name, committed, matching, run_dir, shared_dir
from chairtime.sources.growing_log import extend_log, read_log
from chairtime.sources.tables import read_table, table_path

log = logging.getLogger(__name__)
KEY = fs.KEY

JOB_PARAMS = tr.BoostParams()
BASELINE_F1 = 0.4059
PRUNE_TOLERANCE = 0.01
LASTING_LOG = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("request_ts", T.TimestampType()), T.StructField("predicted_slot", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("model_version", T.StringType()),
])


def _fingerprint(spark: SparkSession, root: str, *parts) -> str:
    """Key of a stored result: changes with the input files (name, length, time of
    writing) and with the settings."""
    files = []
    for name in ("visit_records", "treatment_aliases"):
        for file in sorted(spark.read.parquet(table_path(root, name)).inputFiles()):
            files.append(sorted(matching(spark, unquote(file)).items()))
    h = hashlib.sha1(json.dumps([files, [str(p) for p in parts]]).encode())
    return h.hexdigest()[:16]


def _stored(spark: SparkSession, path: str, build, partition_by: str | None = None) -> DataFrame:
    """The Parquet result stored under ``path`` (keyed by an input fingerprint),
    computed and written into a new attempt folder when none is committed yet.
    Nothing is ever deleted; concurrent or repeated attempts are resolved on read."""
    if not committed(spark, path):
        w = build().write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{path}/{attempt_name()}")
    return spark.read.parquet(committed(spark, path)[0])


def matrices(spark: SparkSession, root: str) -> DataFrame:
    """Train and test feature matrices (written once per input fingerprint)."""
    path = f"{shared_dir(spark)}/feature_store/{_fingerprint(spark, root)}"
    return _stored(spark, path, lambda: fs.split_matrix(spark, root), partition_by="split")


def train_matrix(spark, root):
    return require_rows(matrices(spark, root).filter(F.col("split") == "train"), "train matrix")


def test_matrix(spark, root):
    return require_rows(matrices(spark, root).filter(F.col("split") == "test"), "test matrix")


def fitted_model(spark: SparkSession, root: str, features=fe.FEATURES,
                 params: tr.BoostParams | None = None) -> tuple[tr.BoostedSlotModel, str]:
    params = params or JOB_PARAMS
    base = f"{shared_dir(spark)}/models/{_fingerprint(spark, root, list(features), tr.params_json(params))}"
    if not committed(spark, base, "meta/_SUCCESS"):  # the last part that is written
        train = train_matrix(spark, root)
        weights = tr.balanced_weights(train, fe.LABEL)
        model = tr.train_boosted(tr.with_weights(train, fe.LABEL, weights), list(features), fe.LABEL,
                                 params=params)
        model.save(spark, f"{base}/{attempt_name()}")
    path = committed(spark, base, "meta/_SUCCESS")[0]
    return tr.BoostedSlotModel.load(spark, path), path


def _test_predictions(spark, root, model) -> DataFrame:
    return model.transform(test_matrix(spark, root))


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    model, _ = fitted_model(spark, root)
    out = _test_predictions(spark, root, model)
    return out.select(KEY, fe.LABEL, "predicted_slot", "probabilities")


def train_forest(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    visits = fe.tooth_features(fe.duration_class(fs.visits(spark, root)))
    split = sp.stratified_holdout(visits, fe.LABEL, KEY, 0.2, seed)
    coded = tr.label_codec(split, fe.LABEL)
    cat = ("clinic_pseudo_id", "dentist_pseudo_id", "treatment")
    num = ("total_amount", "appt_day_of_week", "appt_hour_bucket", "tooth_count")
    train = coded.filter((F.col("split") == "train") & F.col(fe.LABEL).isNotNull())
    out_dir = run_dir(spark, "forest")
    tr.train_forest(train, cat, num, seed=seed).write().save(f"{out_dir}/model")
    tr.known_categories(train, cat).write.parquet(f"{out_dir}/categories")
    out = tr.forest_predict(PipelineModel.load(f"{out_dir}/model"), coded.filter(F.col("split") == "holdout"), cat, num,
                            spark.read.parquet(f"{out_dir}/categories"))
    return out.select(KEY, fe.LABEL, "predicted_slot", "probabilities")


def tree_importance(spark: SparkSession, root: str) -> DataFrame:
    model, _ = fitted_model(spark, root)
    return tr.tree_importance(spark, model)


def permutation_importance(spark: SparkSession, root: str, repeats: int = 10) -> DataFrame:
    model, _ = fitted_model(spark, root)
    usage = tr.tree_importance(spark, model).filter(F.col("weight_share") == 0).select("feature").collect()
    return tr.permutation_importance(model, test_matrix(spark, root), KEY, fe.LABEL, repeats=repeats,
                                     unused=[r.feature for r in usage])


def rank_features(spark: SparkSession, root: str) -> DataFrame:
    path = f"{shared_dir(spark)}/rankings/{_fingerprint(spark, root, tr.params_json(JOB_PARAMS))}"
    return _stored(spark, path, lambda: tr.rank_features(tree_importance(spark, root),
                                                         permutation_importance(spark, root)))


def _kept_features(spark, root) -> list[str]:
    kept = {r.feature for r in rank_features(spark, root).filter("keep").select("feature").collect()}
    return [f for f in fe.FEATURES if f in kept]


def _candidate_metrics(spark, root, features) -> tuple[DataFrame, tr.BoostedSlotModel, str]:
    model, path = fitted_model(spark, root, features)
    scored = _test_predictions(spark, root, model)
    return ev.slot_metrics(scored, fe.LABEL, "predicted_slot"), model, path


def prune_and_retrain(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root).select("model", "n_features", "macro_f1", "adopted")


def _candidates(spark: SparkSession, root: str, baseline_f1: float = BASELINE_F1) -> DataFrame:
    path = f"{shared_dir(spark)}/candidates/{_fingerprint(spark, root, tr.params_json(JOB_PARAMS), baseline_f1)}"
    return _stored(spark, path, lambda: _compare_candidates(spark, root, baseline_f1))


def _compare_candidates(spark: SparkSession, root: str, baseline_f1: float) -> DataFrame:
    kept = _kept_features(spark, root)
    full, _, _ = _candidate_metrics(spark, root, fe.FEATURES)
    pruned, _, _ = _candidate_metrics(spark, root, kept)
    both = (full.withColumn("model", F.lit("full")).withColumn("n_features", F.lit(len(fe.FEATURES)))
            .unionByName(pruned.withColumn("model", F.lit("pruned")).withColumn("n_features", F.lit(len(kept)))))
    full_f1 = full.select("macro_f1").scalar()
    pruned_f1 = pruned.select("macro_f1").scalar()
    adopt_pruned = pruned_f1 >= full_f1 - F.lit(PRUNE_TOLERANCE)
    adopted = F.when(F.col("model") == "pruned", adopt_pruned).otherwise(~adopt_pruned)
    out = both.withColumn("adopted", adopted).withColumn("n_features", F.col("n_features").cast("int"))
    gate = F.col("adopted") & (F.col("macro_f1") >= F.lit(baseline_f1) - F.lit(0.05))
    return out.withColumn("gate_passed", F.when(F.col("adopted"), gate)).select(
        "model", "n_features", "macro_f1", "weighted_f1", "accuracy", "mae", "under_rate", "adopted", "gate_passed")


def adopted_model(spark: SparkSession, root: str) -> tuple[tr.BoostedSlotModel, str, str]:
    """(model, path, name) of the candidate that pruning adopts."""
    cands = _candidates(spark, root).filter("adopted").select("model").first()
    features = fe.FEATURES if cands.model == "full" else _kept_features(spark, root)
    model, path = fitted_model(spark, root, features)
    return model, path, f"boosted-{cands.model}-{len(features)}"


def retrain_and_select(spark: SparkSession, root: str, baseline_f1: float = BASELINE_F1,
                       out_dir: str | None = None) -> DataFrame:
    """Train, rank, prune and gate. Only a model that passes the gate is exported and
    becomes the next baseline; the comparison is stored in any case."""
    out_dir = out_dir or run_dir(spark, "retrain")
    cands = _candidates(spark, root, baseline_f1)
    cands.write.mode("errorifexists").parquet(f"{out_dir}/candidates")
    written = spark.read.parquet(f"{out_dir}/candidates")
    if written.filter("gate_passed").isEmpty():
        log.warning("the adopted model is below the baseline; nothing is exported")
        return written
    model, _, name = adopted_model(spark, root)
    model.save(spark, f"{out_dir}/model")
    rank_features(spark, root).write.mode("errorifexists").parquet(f"{out_dir}/feature_ranking")
    _test_predictions(spark, root, model).select(KEY, fe.LABEL, "predicted_slot", "probabilities") \
        .write.mode("errorifexists").parquet(f"{out_dir}/test_predictions")
    scored = spark.read.parquet(f"{out_dir}/test_predictions")
    ev.class_report(scored, fe.LABEL, "predicted_slot").write.mode("errorifexists").parquet(f"{out_dir}/class_report")
    adopted = written.filter("adopted").select(
        F.bround("macro_f1", 4).alias("macro_f1"), F.bround("mae", 2).alias("mae"))
    adopted.write.mode("errorifexists").json(f"{out_dir}/baseline")
    train_matrix(spark, root).select(*model.features).write.mode("errorifexists").parquet(f"{out_dir}/drift_reference")
    smoke_cases(spark, root).write.mode("errorifexists").json(f"{out_dir}/smoke_cases")
    log.info("adopted %s", name)
    return written


def smoke_cases(spark: SparkSession, root: str) -> DataFrame:
    return tr.smoke_cases(test_matrix(spark, root), KEY, fe.FEATURES)


# ---- requests and scoring --------------------------------------------------------------

def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predict_requests")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return sc.validate_requests(requests(spark, root)).select("request_id", "received_at", "valid", "reason")


def requests_to_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = sc.requests_to_rows(sc.validate_requests(requests(spark, root)))
    return rows.drop("received_at")


def score_rows(rows: DataFrame, doctor: DataFrame, clinic: DataFrame, aliases: DataFrame,
               model: tr.BoostedSlotModel, version: str) -> DataFrame:
    """Transformer rows -> one scored log row each (slot, percent probabilities,
    confidence, the 17 features as JSON)."""
    feats = mx.feature_matrix(rows.withColumn("scheduled_duration_min", F.lit(None).cast("long")),
                              doctor, clinic, aliases, key="request_id",
                              extra=("received_at", "time_of_day"), label=False)
    scored = model.transform(feats)
    probs = F.transform("probabilities", lambda p: p * 100.0)
    payload = F.to_json(F.struct(*[F.col(f) for f in fe.FEATURES]), {"ignoreNullFields": "false"})
    return scored.select(
        "request_id", F.col("received_at").alias("request_ts"), "predicted_slot", probs.alias("probabilities"),
        F.array_max(probs).alias("confidence"), "time_of_day", "tooth_count", payload.alias("features_json"),
        F.lit(version).alias("model_version"))


@contextmanager
def checked_once(deliveries: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The validated deliveries and the transformer rows of the valid ones, kept while they are
    in use: a filter on ``valid`` would else parse each body once for every field it checks."""
    validated = sc.validate_requests(deliveries).persist()
    rows = sc.requests_to_rows(validated).persist()
    try:
        yield validated, rows
    finally:
        rows.unpersist()
        validated.unpersist()


def score_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate, map, featurise and score a batch of requests; quarantine the
    rejected ones and append the scored rows to the prediction log."""
    out_dir = out_dir or run_dir(spark, "score")
    model, _, name = adopted_model(spark, root)
    with checked_once(requests(spark, root)) as (validated, rows):
        validated.filter(~F.col("valid")).select("request_id", "received_at", "body", "reason") \
            .write.mode("append").parquet(f"{out_dir}/quarantine")
        doctor, clinic = fs.train_profiles(spark, root)
        scored = score_rows(rows, doctor, clinic, fs.aliases(spark, root), model, name)
        scored.write.mode("append").parquet(f"{out_dir}/prediction_log")
    return spark.read.parquet(f"{out_dir}/prediction_log")


def extend_prediction_log(spark: SparkSession, root: str, log_dir: str) -> int:
    """Score the requests that the lasting log under ``log_dir`` lacks, add them to it and
    return how many there were. Rejected deliveries go to ``quarantine`` once each."""
    with checked_once(requests(spark, root)) as (validated, rows):
        rejected = validated.filter(~F.col("valid")).select(
            F.struct("request_id", "received_at").alias("delivery"), "request_id", "received_at", "body", "reason")
        extend_log(rejected, f"{log_dir}/quarantine", "delivery")
        known = read_log(spark, f"{log_dir}/log", LASTING_LOG).select("request_id")
        new = rows.join(known, "request_id", "left_anti")
        if new.isEmpty():
            return 0
        model, _, name = adopted_model(spark, root)
        doctor, clinic = fs.train_profiles(spark, root)
        scored = score_rows(new, doctor, clinic, fs.aliases(spark, root), model, name).withColumn("origin", F.lit("scored"))
        return extend_log(scored.select(LASTING_LOG.fieldNames()), f"{log_dir}/log", "request_id")


def lasting_prediction_log(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """The lasting log with the latest outcome of every prediction: it takes over the earlier
    ``prediction_log`` and then each new request. The requests are offered twice, as after a
    retry; the second time adds nothing. Without ``log_dir`` a new log is begun."""
    log_dir = log_dir or run_dir(spark, "lasting_log")
    earlier = read_table(spark, root, "prediction_log").select(
        "request_id", F.lit("logged").alias("origin"), F.col("request_ts").try_cast("timestamp").alias("request_ts"),
        "predicted_slot", F.col("prediction_confidence").alias("confidence"), "model_version")
    extend_log(earlier, f"{log_dir}/log", "request_id")
    for _ in range(2):
        log.info("%d requests added", extend_prediction_log(spark, root, log_dir))
    logged = read_log(spark, f"{log_dir}/log", LASTING_LOG)
    outcomes = sc.attach_outcomes(logged, read_table(spark, root, "outcome_events"))
    return outcomes.select(*LASTING_LOG.fieldNames(), "actual_duration")
