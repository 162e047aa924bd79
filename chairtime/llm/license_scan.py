"""Licence notices in texts, by an exact set-similarity join with templates.

A template is a phrase or a notice, taken as the set of its words. All words are
ordered by how many texts hold them, rarest first. A block of text can only hold
the asked share of a template if it has one of the template's few rarest words
(prefix filter), enough of its words (length filter) and enough of them left from
the first common one on (positional filter). What passes is counted exactly.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases must stand word by word; each place is reported.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices are found by the share of their words that a block holds.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the"
    " license at http www apache org licenses": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the"
    " gnu general public license as published by the free software foundation": "gpl",
}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words of a text. (``lower`` also folds letters outside A-Z, which moves
    no word boundary and turns none of them into an ASCII letter of a template.)"""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def block_step(length: int) -> int:
    """Words from one block to the next for a template of ``length`` words: a power of two, so
    that templates of many lengths share few sets of blocks."""
    return max(32, 1 << (length - 1).bit_length())


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                 phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: ``n_words``; ``places`` (word numbers from 0 where a phrase
    starts); ``phrase_labels`` and ``labels`` (of phrases, and of phrases and notices;
    sorted); ``score`` (largest share of an accepted template that one block holds, else 0).

    Null and empty texts give a row without words or labels. Rows repeated with the same
    id and text give one row. Other columns are not read. A template is sought in blocks
    of twice its own length (rounded up, see ``block_step``) that start every half block, so each
    stretch of its length lies whole in one, and other templates do not change what it matches.
    """
    templates = [(text.split(), label, kind) for group, kind in ((phrases, True), (notices, False))
                 for text, label in group.items()]
    vocabulary = sorted({w for t, _, _ in templates for w in t})
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    every = F.array(*map(F.lit, vocabulary))
    # One row per template word at most, whatever the corpus.
    counted = docs.select(F.explode(F.array_intersect(every, words(F.col("text")))).alias("w")).groupBy("w").count().collect()
    seen = {r.w: r["count"] for r in counted}
    ranked = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))

    entries = []
    for text, label, is_phrase in templates:
        tokens = sorted(set(text), key=ranked.index)
        need = math.ceil(threshold * len(tokens) - 1e-9)
        for at, token in enumerate(tokens[:len(tokens) - need + 1]):
            entries.append(F.struct(
                F.lit(token).alias("token"), F.lit(at).alias("at"), F.lit(need).alias("need"), F.lit(label).alias("label"),
                F.lit(block_step(len(text))).alias("step"),
                F.array(*map(F.lit, tokens)).alias("tokens"), F.array(*map(F.lit, text)).alias("phrase"),
                F.lit(is_phrase).alias("is_phrase")))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))
    rare = F.array(*map(F.lit, sorted({e for t, _, _ in templates for e in sorted(set(t), key=ranked.index)[
        :len(set(t)) - math.ceil(threshold * len(set(t)) - 1e-9) + 1]})))

    order = F.array(*map(F.lit, ranked))

    def blocks_of(step: int) -> Column:
        """The first block, which stands for the text, and those that hold a rare word."""
        def block(b: Column) -> Column:
            part = F.slice("words", b * step + 1, F.lit(2 * step))
            # array_intersect keeps the order of its first argument: the global one
            return F.struct(F.lit(step).alias("step"), b.alias("b"), F.array_intersect(order, part).alias("known"), part.alias("part"))

        last = F.greatest(F.ceil(F.size("words") / step).cast("int"), F.lit(1)) - 1
        return F.filter(F.transform(F.sequence(F.lit(0), last), block), lambda x: (x.b == 0) | F.arrays_overlap(x.known, rare))

    steps = sorted({block_step(len(t)) for t, _, _ in templates})
    blocks = (docs.select("id", F.xxhash64("text").alias("print"), words(F.col("text")).alias("words"))
              .select("id", "print", F.size("words").cast("long").alias("n_words"),
                      F.explode(F.concat(*map(blocks_of, steps))).alias("x"))
              .select("id", "print", "n_words", "x.*"))
    asked = blocks.select("*", F.explode_outer(F.array_intersect("known", rare)).alias("token"))
    place = F.array_position("known", F.col("token")) - 1
    common = F.array_intersect("known", "tokens")
    joined = asked.join(F.broadcast(index), ["token", "step"], "left")
    passes = ((F.size("known") >= F.col("need"))
              & (F.least(F.size("tokens") - F.col("at"), F.size("known") - place) >= F.col("need"))
              & (common[0] == F.col("token")) & (F.size(common) >= F.col("need")))
    starts = F.filter(F.sequence(F.lit(0), F.col("step") - 1),
                      lambda p: F.slice("part", p + 1, F.size("phrase")) == F.col("phrase"))
    matched = joined.select(
        "id", "print", "n_words", "label", "is_phrase", F.coalesce(passes, F.lit(False)).alias("ok"),
        (F.size(common) / F.size("tokens")).alias("share"),
        F.when(passes & F.col("is_phrase"), F.transform(starts, lambda p: (p + F.col("b") * F.col("step")).cast("long"))).alias("starts"))
    ok = F.col("ok") & (~F.col("is_phrase") | (F.size("starts") > 0))
    labels = lambda test: F.array_sort(F.collect_set(F.when(test, F.col("label"))))
    return matched.groupBy("id", "print").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_set(F.when(ok, F.col("starts"))))).alias("places"),
        labels(ok & F.col("is_phrase")).alias("phrase_labels"), labels(ok).alias("labels"),
        F.coalesce(F.max(F.when(ok, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("print").withColumnRenamed("id", id_col)
