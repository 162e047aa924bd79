"""Quality classifier: logistic regression over hashed word n-grams.

Words and runs of punctuation are hashed, alone and in pairs, into a fixed number
of weights. The weights are learnt with follow-the-regularised-leader updates
(FTRL-Proximal) and a text is scored by one sparse dot product. A pair of equal
neighbours is one shared feature, so repetition is recognised whatever the word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.llm.wordhash import byte_classes, hashed_words, mix

BITS = 18


@dataclass(frozen=True)
class QualityModel:
    """``2 ** BITS`` weights and a bias: two megabytes, whatever the corpus."""

    weights: np.ndarray
    bias: float


def _features(column: pa.Array):
    """For successive runs of rows: ``(n-gram offsets, n-gram indices)``."""
    shift = np.uint64(64 - BITS)
    for ends, words in hashed_words(column, byte_classes(punctuation=True), fold_case=False):
        nexts = np.append(words[1:], np.uint64(0)) if len(words) else words
        pairs = np.where(words == nexts, np.uint64(1), words * np.uint64(3) + nexts)
        lasts = ends[1:][np.diff(ends) > 0] - 1
        pairs[lasts] = np.uint64(2)  # the end of a text is a neighbour too
        grams = np.empty(2 * len(words), np.int64)
        grams[0::2], grams[1::2] = words >> shift, mix(pairs) >> shift
        yield 2 * ends, grams


def fit(labelled: DataFrame, text: str = "text", label: str = "label", order: str = "order",
        passes: int = 6, alpha: float = 8.0, beta: float = 0.1, l1: float = 1e-4, l2: float = 1e-4) -> QualityModel:
    """Learn from ``labelled`` rows (``text``, 0/1 ``label``), in the order of ``order``.

    FTRL is sequential, so one task learns from all rows: callers pass a sample of
    bounded size. Without rows, or with one label only, the model is still defined
    (it predicts the share of label 1, one half without rows).
    """
    @F.arrow_udf("struct<at:array<int>,share:array<float>>")
    def sparse(column: pa.Array) -> pa.Array:
        at, share, sizes = [], [], [0]
        for ends, grams in _features(column):
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                found, counts = np.unique(grams[a:b], return_counts=True)
                at.append(found.astype(np.int32))
                share.append((counts / max(b - a, 1)).astype(np.float32))
                sizes.append(len(found))
        offsets = pa.array(np.cumsum(sizes), pa.int32())
        join = lambda parts, kind: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*parts, np.zeros(0, kind)]).astype(kind)))
        return pa.StructArray.from_arrays([join(at, np.int32), join(share, np.float32)], ["at", "share"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        z, n = np.zeros(2 ** BITS + 1), np.zeros(2 ** BITS + 1)
        share = rows["y"].mean()
        prior = np.log(max(share, 1e-3) / max(1 - share, 1e-3))

        def weights(at):
            zs = z[at]
            return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(n[at])) / alpha + l2))

        for _ in range(passes):
            for at, x, y in zip(rows["at"], rows["share"], rows["y"], strict=True):
                at, x = np.append(at, 2 ** BITS), np.append(np.sqrt(x), 1.0)
                w = weights(at)
                g = (1 / (1 + np.exp(-np.clip(prior + w @ x, -35, 35))) - y) * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
        w = weights(np.arange(2 ** BITS + 1))
        return pd.DataFrame({"weights": [w[:-1].astype("<f8").tobytes()], "bias": [prior + w[-1]]})

    rows = (labelled.filter(F.col(label).isin(0, 1))
            .select(F.col(order).alias("order"), F.col(label).cast("double").alias("y"), sparse(F.col(text)).alias("f"))
            .select(F.lit(0).alias("sample"), "order", "y", "f.at", "f.share"))
    found = rows.groupBy("sample").applyInPandas(learn, "weights binary, bias double").first()
    if found is None:
        return QualityModel(np.zeros(2 ** BITS), 0.0)
    return QualityModel(np.frombuffer(found.weights, "<f8"), found.bias)


def score(model: QualityModel, text: Column) -> Column:
    """Probability of label 1 for each text; null and empty texts get the bias alone."""
    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for ends, grams in _features(column):
            rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            # the square root of a feature's share damps frequent features, as in learning
            keys, counts = np.unique(rows << BITS | grams, return_counts=True)
            rows, shares = keys >> BITS, counts / np.diff(ends)[keys >> BITS]
            dots = np.bincount(rows, model.weights[keys & (2 ** BITS - 1)] * np.sqrt(shares), len(ends) - 1)
            out.append(1 / (1 + np.exp(-np.clip(dots + model.bias, -35, 35))))
        return pa.array(np.concatenate(out))

    return scored(text)
