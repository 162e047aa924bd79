"""Manifest, conversation trie, list ranks and token counts against plain versions, on
small rows made up for the tests."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from chairtime.llm import list_ranks, merkle, prefix_trie, queries, token_counts


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def folded(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest(spark):
    dice = random.Random(3)
    docs = [(k, dice.choice([None, "", "a", "b", "b", "b"]), dice.choice([None, "", "é\n" * k])) for k in range(60)] + [(7, "b", "x")] * 2
    rows = spark.createDataFrame(docs, "root long, source string, at string")  # names that the operator uses itself
    rows = rows.withColumn("leaf", merkle.record_digest(F.col("root"), F.col("source"), F.col("at"))).withColumnRenamed("root", "key")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for key, source, at in docs:
        trees.setdefault(source, []).append((key, sha(field(key), field(source), field(at))))
    subroots = {s: folded([leaf for _, leaf in sorted(t)]) for s, t in trees.items()}
    root = folded([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s or ""))])
    proven = merkle.prove(rows, tree="source", order="key").select(
        "*", merkle.fold(F.col("leaf"), F.col("proof")).alias("same"), merkle.fold(F.lit("other"), F.col("proof")).alias("other")).collect()
    assert len(proven) == len(docs)
    assert all(r.subroot == subroots[r.source] and r.root == r.same == root != r.other for r in proven)
    assert merkle.prove(rows.limit(0), tree="source", order="key").count() == 0
    lone = merkle.prove(rows.limit(1), tree="source", order="key").first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []


def test_list_ranks_in_any_order(spark):
    order = random.Random(4).sample(range(1000), 300)
    links = spark.createDataFrame(list(zip(order, [*order[1:], -1])), "id long, next long")
    assert {r.id: r.place for r in list_ranks.list_ranks(links, block=16).collect()} == {k: i for i, k in enumerate(order)}


def test_prefix_trie(spark):
    dice = random.Random(5)
    talks = {c: [(dice.choice(["user", None]), dice.choice(["a", "b", ""])) for _ in range(dice.randrange(1, 5))] for c in range(40)}
    rows = [(c, k or None, role, text) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = prefix_trie.number_turns(spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string"))
    ids = spark.range(42).select(F.col("id").alias("conv_id"))  # the last two have no turns
    named = {c: [(role or "", text) for role, text in talks.get(c, [])] for c in range(42)}
    members = {}
    for c, said in named.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(c)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    inner = {n[:-1] for n in members if n}
    expected = {(min(m), len(n)): (
        min(members[n[:-1]]) if n else None, len(m), sum(len(o) == len(n) + 1 for o in below(n)), sum(o not in inner for o in below(n)),
        sum((len(members[o]) - 1) * len(o[-1][1]) for o in below(n) if o), sha(",".join(str(c) for c in m if len(named[c]) == len(n))))
        for n, m in members.items()}
    found = {(r[0], r[1]): tuple(r[2:]) for r in prefix_trie.prefix_trie(turns, ids).collect()}
    assert found == expected


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer

    definition = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    dice = random.Random(6)
    texts = ["", " ", " " * 1_000_000 + "x", "a" * 5000, "".join(dice.choice("abcdefgh") for _ in range(20_000)), "eyJ" * 50_000,
             "it's <|endoftext|><|endoftext|> 12\r\n\t é世界 'LL", *["".join(dice.choice("ab'srel  \n1é!中") for _ in range(300)) for _ in range(200)]]
    assert token_counts.TokenCounter(definition).count([*texts, None]) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts] + [0]
