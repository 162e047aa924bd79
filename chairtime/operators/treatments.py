"""Mapping free-text treatments onto the dictionary: prefix code, exact alias,
partial similarity, else UNKNOWN.

Matching works on the distinct texts of the input, not on every row: the texts
repeat heavily, so prefix and exact lookups run once per text and only the texts
they leave unmatched go to the similarity scorer. The per-text result is then
joined back to the rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions import similarity
from chairtime.functions import text as tx
from chairtime.operators.common import spread_key

UNKNOWN = "UNKNOWN"
COMPOSITE_CLASS = "COMPOSITE_FILL"
EM_DASH = "\N{EM DASH}"
PREFIX_RE = f"^([A-Za-z]+){tx.WS}*{EM_DASH}"
FUZZY_MIN_SCORE = 85.0
# Aliases that the similarity scorer holds at a time; a larger dictionary takes several passes.
DICTIONARY_BLOCK = 5000


def alias_key(c) -> F.Column:
    return F.lower(tx.strip_ws(c))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Lower-cased, stripped alias -> class. A repeated alias takes the class of
    its last dictionary position and the position of its first."""
    pos = F.struct("class_order", "alias_order")
    return (aliases.filter(F.col("alias").isNotNull())
            .withColumn("alias_key", alias_key("alias"))
            .groupBy("alias_key")
            .agg(F.max_by("class_name", pos).alias("class_name"), F.min(pos).alias("_p"))
            .select("alias_key", "class_name",
                    F.col("_p.class_order").alias("position_class"),
                    F.col("_p.alias_order").alias("position_alias")))


def class_encoding(aliases: DataFrame) -> DataFrame:
    """Sorted distinct class names -> 0..N-1 (binary string order)."""
    classes = aliases.select("class_name").distinct()
    return classes.withColumn("code", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("long"))


def class_aliases(aliases: DataFrame) -> DataFrame:
    """The dictionary by class: its position from 0 and its aliases as written, in
    dictionary order (those without a place last). A class without aliases has an empty list."""
    placed = F.struct(F.col("alias_order").isNull().alias("last"), "alias_order", "alias")
    listed = F.array_sort(F.collect_list(F.when(F.col("alias").isNotNull(), placed)))
    classes = aliases.groupBy("class_name").agg(F.min("class_order").alias("_first"), listed.alias("_aliases"))
    position = F.row_number().over(Window.orderBy(F.col("_first").asc_nulls_last(), "class_name")) - 1
    return classes.select("class_name", position.cast("int").alias("position"),
                          F.transform("_aliases", lambda a: a["alias"]).alias("aliases"))


def distinct_texts(df: DataFrame, text_col: str = "treatment") -> DataFrame:
    return df.select(F.col(text_col).alias("treatment")).filter(F.col("treatment").isNotNull()).distinct()


def _dictionary_blocks(lookup: DataFrame) -> list[list[tuple[str, str]]]:
    """The aliases with their classes in dictionary order, in blocks of bounded size."""
    ordered = lookup.orderBy("position_class", "position_alias", "alias_key").select("alias_key", "class_name")
    rows = [(r.alias_key, r.class_name) for r in ordered.collect()]
    return [rows[k:k + DICTIONARY_BLOCK] for k in range(0, len(rows), DICTIONARY_BLOCK)]


def _look_up(texts: DataFrame, key: F.Column, lookup: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the class of the alias that equals ``key``, else null."""
    aliases = lookup.select(F.col("alias_key").alias("_alias"), F.col("class_name").alias(name))
    return texts.withColumn("_key", key).join(aliases, F.col("_key") == F.col("_alias"), "left").drop("_key", "_alias")


def prefix_of(c) -> F.Column:
    prefix = F.regexp_extract(tx.strip_ws(c), PREFIX_RE, 1)
    return F.when(prefix != "", prefix)


def match_prefix(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stage 1: ASCII letters before an em dash, looked up as an alias."""
    found = _look_up(texts.withColumn("prefix", prefix_of("treatment")), F.lower("prefix"), lookup, "prefix_class")
    return found.select("treatment", "prefix", "prefix_class")


def match_exact(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stage 2: stripped, lower-cased equality with an alias."""
    return _look_up(texts, alias_key("treatment"), lookup, "exact_class").select("treatment", "exact_class")


def _best_aliases(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``best_score`` and ``best_class``, the most similar alias and the first of equals,
    to every text that is not ``settled``. Scoring is the costly step, so the few distinct
    texts are spread over the shuffle width first."""
    width = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = (texts.withColumns({"_t": alias_key("treatment"), "best_score": F.lit(0.0), "best_class": F.lit(None).cast("string")})
              .repartition(width))

    def scorer(aliases):
        def score(batches):
            for pdf in batches:
                best = list(zip(pdf["best_score"], pdf["best_class"], strict=True))
                for k, (text, settled) in enumerate(zip(pdf["_t"], pdf["settled"], strict=True)):
                    if not settled:
                        value, name = similarity.best_alias(text or "", aliases)
                        if best[k][1] is None or value > best[k][0]:
                            best[k] = float(value), name
                yield pdf.assign(best_score=[b[0] for b in best], best_class=pd.Series([b[1] for b in best], dtype=object))
        return score

    for aliases in _dictionary_blocks(lookup):
        scored = scored.mapInPandas(scorer(aliases), scored.schema)
    return scored


def match_fuzzy(texts: DataFrame, lookup: DataFrame, min_score: float = FUZZY_MIN_SCORE) -> DataFrame:
    """Stage 3: best partial similarity against every alias, accepted at ``min_score``."""
    scored = _best_aliases(texts.select("treatment", F.lit(False).alias("settled")), lookup)
    return scored.select("treatment", "best_score", F.when(F.col("best_score") >= min_score, F.col("best_class")).alias("fuzzy_class"))


def canonical_texts(texts: DataFrame, lookup: DataFrame, min_score: float = FUZZY_MIN_SCORE) -> DataFrame:
    """Distinct text -> (treatment_canonical, match_stage). Prefix and exact lookups are
    joins; the similarity scorer sees only the texts that they leave open."""
    early = _look_up(_look_up(texts, F.lower(prefix_of("treatment")), lookup, "_prefix"), alias_key("treatment"), lookup, "_exact")
    scored = _best_aliases(early.withColumn("settled", F.coalesce("_prefix", "_exact").isNotNull()), lookup)
    fuzzy = F.when(F.col("best_score") >= min_score, F.col("best_class"))
    stage = (F.when(F.col("_prefix").isNotNull(), "prefix").when(F.col("_exact").isNotNull(), "exact")
             .when(fuzzy.isNotNull(), "fuzzy").otherwise("none"))
    return scored.select("treatment", F.coalesce("_prefix", "_exact", fuzzy, F.lit(UNKNOWN)).alias("treatment_canonical"),
                         stage.alias("match_stage"))


def canonicalize(df: DataFrame, aliases: DataFrame, text_col: str = "treatment") -> DataFrame:
    """Add treatment_canonical, match_stage, treatment_class (code) and
    composite_treatment_flag to every row; a class without a code fails."""
    codes = class_encoding(aliases)
    per_text = canonical_texts(distinct_texts(df, text_col), alias_lookup(aliases)).withColumnRenamed("treatment", "_text")
    per_text = per_text.join(codes.withColumnRenamed("class_name", "treatment_canonical"), "treatment_canonical", "left")
    joined = (spread_key(df, text_col, "_key").join(per_text, F.col("_key") == F.col("_text"), "left").drop("_key", "_text")
              .withColumn("treatment_canonical", F.coalesce("treatment_canonical", F.lit(UNKNOWN)))
              .withColumn("match_stage", F.coalesce("match_stage", F.lit("none"))))
    unknown = F.when(F.col("treatment_canonical") == UNKNOWN, codes.filter(F.col("class_name") == UNKNOWN).select("code").scalar())
    missing = F.raise_error(F.concat(F.lit("treatment class has no code: "), F.col("treatment_canonical")))
    return (joined.withColumn("treatment_class", F.coalesce("code", unknown, missing.cast("long"))).drop("code")
            .withColumn("composite_treatment_flag",
                        (F.col("treatment_canonical") == COMPOSITE_CLASS).cast("int")))


def unknown_rate(canonical: DataFrame, warn_above: float = 0.10) -> DataFrame:
    rows = F.count(F.lit(1))
    unknown = F.count_if(F.col("treatment_canonical") == UNKNOWN)
    return canonical.agg(rows.alias("rows"), unknown.alias("unknown_rows")).select(
        "rows", "unknown_rows",
        F.coalesce(F.try_divide(F.col("unknown_rows").cast("double"), F.col("rows")), F.lit(0.0)).alias("unknown_rate"),
    ).withColumn("warn", F.col("unknown_rate") > warn_above)
