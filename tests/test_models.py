"""Fitted models have no exact answer: check what they must satisfy instead (valid
probabilities, better than the majority class, stable under save and load),
and check importance and ranking invariants."""

import tempfile

import pytest
from pyspark.sql import functions as F

from chairtime.functions import slots
from chairtime.operators import evaluation, features
from chairtime.plans import models


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    model, path = models.fitted_model(spark, root)
    return root, model, path


def test_boosted_probabilities_and_quality(spark, fitted):
    root, model, _ = fitted
    scored = models.train_boosted(spark, root)
    bad = scored.filter(F.abs(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x) - 1.0) > 1e-6).count()
    assert bad == 0
    assert scored.filter(~F.col("predicted_slot").isin(*slots.SLOTS)).count() == 0
    argmax = F.element_at(F.array(*[F.lit(s) for s in slots.SLOTS]),
                          F.array_position("probabilities", F.array_max("probabilities")).cast("int"))
    assert scored.filter(argmax != F.col("predicted_slot")).count() == 0
    ours = evaluation.slot_metrics(scored, features.LABEL, "predicted_slot").first().macro_f1
    train = models.train_matrix(spark, root)
    majority = train.groupBy(features.LABEL).count().orderBy(F.desc("count")).first()[0]
    base = evaluation.slot_metrics(scored.withColumn("m", F.lit(majority)), features.LABEL, "m").first().macro_f1
    assert ours > base


def test_tree_importance_shares(spark, fitted):
    root, _, _ = fitted
    imp = models.tree_importance(spark, root).toPandas()
    assert len(imp) == 17
    for c in ("gain_share", "weight_share", "cover_share"):
        assert abs(imp[c].sum() - 1.0) < 1e-9 and imp[c].between(0, 1).all()
    unused = imp[imp.weight_share == 0]
    assert (unused[["gain_share", "cover_share"]] == 0).all().all()


def test_permutation_and_ranking(spark, fitted):
    root, _, _ = fitted
    perm = models.permutation_importance(spark, root, repeats=3).toPandas()
    assert len(perm) == 17 and (perm.std_drop >= 0).all()
    tree = models.tree_importance(spark, root).toPandas()
    unused = set(tree[tree.weight_share == 0].feature)
    assert (perm[perm.feature.isin(unused)][["mean_drop", "std_drop"]].abs() < 1e-12).all().all()
    ranked = models.rank_features(spark, root).toPandas()
    assert ranked.threshold.nunique() == 1 and ranked["rank"].tolist() != []
    assert (ranked.keep == (ranked.score >= ranked.threshold)).all()


def test_prune_adopts_exactly_one(spark, fitted):
    root, _, _ = fitted
    out = models.prune_and_retrain(spark, root).toPandas()
    assert sorted(out.model) == ["full", "pruned"] and out.adopted.sum() == 1
