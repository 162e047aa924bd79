"""Text operators against plain restatements, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from chairtime.llm import license_scan, near_duplicates, packing, pieces, quality, queries, secret_scan, sharding

SEED = 11


def rows(spark, texts):
    """Documents with the given texts, ids from 0, and a clashing extra column."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, blob string")


def prose(rng, n, words="ab cd efg hi jkl mno pq rstu vw xyz é ß".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


ODD = [None, "", " ", "\n\t ", "one", "one two", "a" * 3000, "é " * 500]


def test_license_phrases_and_notices(spark):
    notice = next(iter(license_scan.NOTICES)).split()
    texts = ODD + [
        "The MIT\nLicense. mit license; CC BY-NC 4.0", "license mit", "apache, version of a license",
        "word " * 333 + "GNU General Public License " + "word " * 50, " ".join(notice[2:]), " ".join(notice[:9]),
        "Mit mit license license"]
    found = {r.doc_id: r for r in license_scan.license_scan(rows(spark, texts + texts)).collect()}
    assert len(found) == 2 * len(texts)
    for i, text in enumerate(texts):
        words = re.findall(license_scan.WORD, (text or "").lower())
        places = {k: label for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()}
        assert (found[i].n_words, found[i].places) == (len(words), sorted(places))
        assert found[i].phrase_labels == sorted(set(places.values())) and 0 <= found[i].score <= 1
    notice_rows = [found[len(ODD) + k] for k in (4, 5)]
    assert [r.labels for r in notice_rows] == [["mit"], []]


def test_notices_do_not_depend_on_other_templates(spark):
    rng = random.Random(SEED)
    notices = license_scan.NOTICES
    bsd = next(n for n, label in notices.items() if label == "bsd").split()
    spread = " ".join(w + " filler" * 6 for w in bsd)
    texts = [spread, "x " * 45 + " ".join(bsd), " ".join(rng.sample(bsd, len(bsd))), *ODD]
    texts += [" ".join(rng.choice(bsd) if rng.random() < 0.8 else "x" for _ in range(n)) for n in (20, 60, 300) for _ in range(8)]
    long = " ".join(f"term{k}" for k in range(400))
    alone = license_scan.license_scan(rows(spark, texts)).collect()
    more = license_scan.license_scan(rows(spark, [*texts, "a " * 90 + long]), notices={**notices, long: "long"}).collect()
    assert {r.doc_id: r for r in more if r.doc_id < len(texts)} == {r.doc_id: r for r in alone}
    assert next(r.labels for r in more if r.doc_id == len(texts)) == ["long"]

    def holds(text, notice):
        """By brute force: 80 % of the notice's words in one of the blocks of 64 words."""
        found, asked = re.findall(license_scan.WORD, (text or "").lower()), set(notice.split())
        return any(len(asked & set(found[k:k + 64])) >= 0.8 * len(asked) for k in range(0, len(found), 32))

    for r in alone:
        assert r.labels == sorted({label for n, label in notices.items() if holds(texts[r.doc_id], n)} | set(r.phrase_labels))
    assert [r.labels for r in sorted(alone)[:3]] == [[], ["bsd"], ["bsd"]]


def test_license_scan_of_no_rows(spark):
    assert license_scan.license_scan(rows(spark, ["x"]).limit(0)).count() == 0


def test_quality_learns_repetition_and_marks(spark):
    rng = random.Random(SEED)
    good = [prose(rng, 60) for _ in range(120)]
    poor = [" ".join([prose(rng, 1)] * 50) if k % 2 else prose(rng, 50).replace(" ", "### ") for k in range(40)]
    data = spark.createDataFrame([(k, t, int(k < 120)) for k, t in enumerate(good + poor)], "order long, text string, label int")
    model = quality.fit(data.filter("order % 4 != 0"))
    scores = {r.order: r.s for r in data.filter("order % 4 = 0").select("order", quality.score(model, F.col("text")).alias("s")).collect()}
    assert all((s >= 0.3) == (k < 120) for k, s in scores.items())
    odd = [r.s for r in rows(spark, ODD).select(quality.score(model, F.col("text")).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1] == odd[2]


def test_quality_without_labels(spark):
    model = quality.fit(spark.createDataFrame([], "order long, text string, label int"))
    assert rows(spark, ["x"]).select(quality.score(model, F.col("text")).alias("s")).first().s == 0.5


def test_quality_on_held_out_documents(spark, data_dir):
    scored = queries.quality_scores(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    assert scored.join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.98


def test_pieces_equal_the_model(spark):
    import sentencepiece

    rng = random.Random(SEED)
    model = queries.tokenizer_file("piece_bpe_32k.model")
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + ["  a\tb\n c ", "日本 😀", "<s>x</s>", "a▁b", "ab" * 200, "\0 x"] + [
        "".join(rng.choice("ab the.é\n,_1") for _ in range(rng.randrange(1, 200))) for _ in range(200)]
    coded = rows(spark, texts).withColumn("ids", pieces.encode_pieces(F.col("text"), model))
    for r in coded.withColumn("back", pieces.decode_pieces(F.col("ids"), model)).collect():
        assert r.ids == source.encode(r.text or "")
        assert r.back == (r.text or "").replace("▁", " ")


def test_piece_ids_are_proven_by_decoding(spark):
    model = queries.tokenizer_file("piece_bpe_32k.model")
    texts = ["one word", " two  spaces ", "a ▁ mark of the model", "", None, "ünïcödé 漢字 🎈", "x" * 5000]
    got = rows(spark, texts).withColumn("coded", pieces.proven_pieces(F.col("text"), model)).select(
        "text", "coded.*", pieces.encode_pieces(F.col("text"), model).alias("alone")).collect()
    assert all(r.ids == r.alone for r in got)
    assert [r.text for r in got if not r.round_trip] == ["a ▁ mark of the model"]


def test_words_met_again_keep_their_ids(monkeypatch):
    """Whatever is kept of earlier texts, ids stay the same."""
    table = pieces.PieceTable(queries.tokenizer_file("piece_bpe_32k.model"))
    texts = [f"the same words {k % 3} and number{k} again" for k in range(200)]
    whole = table.encode(texts)
    monkeypatch.setattr(pieces, "SLICE_CHARS", 300)
    for held in (20, 10**6):
        monkeypatch.setattr(pieces, "HELD_WORDS", held)
        assert table.encode(texts).equals(whole)


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(SEED)
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    encode = packing.byte_bpe(ranks)
    texts = ODD + [prose(rng, rng.randrange(1, 400)) for _ in range(150)]
    packed = packing.pack(rows(spark, texts).repartition(2), ranks, window=128, group_docs=50).collect()
    tokens, windows = collections.defaultdict(bytes), collections.defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(tokens[r.doc_id]) and r.length * 4 == len(r.ids)
        tokens[r.doc_id] += bytes(r.ids)
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert tokens[i] == b"".join(t.to_bytes(4, "little") for t in [*encode(text or ""), packing.END_ID])
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack(rows(spark, ["x"]).limit(0), ranks).count() == 0


def test_rank_file_equals_tokenizer_definition():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.byte_bpe(queries.tokenizer_file("byte_bpe_50k.tiktoken"), packing.added_tokens(queries.tokenizer_file("byte_bpe_50k.json")))
    rng = random.Random(SEED)
    marked = ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n\ny", "<|endoftext| >"]
    for text in ["", " \n\n  x", "it's 12.5 €", "日本 😀", *marked, *(prose(rng, 50) for _ in range(20))]:
        assert encode(text) == other.encode(text, add_special_tokens=False).ids


def test_packed_ids_of_an_end_marker_in_the_text(spark):
    packed = queries.pack(rows(spark, ["a <|endoftext|> b"])).first()
    assert (packed.doc_tokens, bytes(packed.ids)) == (5, b"".join(t.to_bytes(4, "little") for t in (64, 220, 50256, 275, packing.END_ID)))


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(SEED)
    lengths = [rng.randrange(1, 101) for _ in range(400)]
    at, _ = packing.best_fit(lengths, 100)
    rooms, expected = [], {}
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fits = [r for r in rooms if r >= lengths[k]]
        expected[k] = min(fits) if fits else 100
        if fits:
            rooms.remove(min(fits))
        rooms.append(expected[k] - lengths[k])
    assert max(at) + 1 == len(rooms)


def test_secrets_and_ledger(spark, tmp_path):
    # Made-up credentials for the test.
    key = "AKIA" + "A1B2" * 4
    texts = ODD + [f"password={'x' * 8} and {key}", f"Token: 'short' {'0af' * 11}", "secret=token:abcdefgh1", f"é {key} API_KEY = \"{'f' * 32}\"",
                   f"é {key} API_KEY = \"{'f' * 32}\""]
    ledger = str(tmp_path / "ledger")
    found = secret_scan.scan_secrets(rows(spark, texts), ledger).collect()
    assert len(found) == len(texts)
    for r in found:
        text, expected = r.text or "", []
        for order, kind in enumerate(secret_scan.BASE_KINDS):
            pattern, group, least = secret_scan.RULES[kind]
            expected += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert [tuple(s) for s in r.secrets] == [(k, a, b) for a, _, k, b in sorted(expected)]
        assert r.blob == hashlib.sha256(text.encode()).hexdigest()
    assert secret_scan.read_ledger(spark, ledger).count() == len({t or "" for t in texts})
    again = secret_scan.scan_secrets(rows(spark, [*texts, "new"]), ledger)
    assert again.filter(F.size("secrets") > 0).count() == 5  # a long run of one letter is a hex string too
    assert secret_scan.read_ledger(spark, ledger).count() == len({t or "" for t in texts}) + 1


def test_redaction(spark):
    data = spark.sql("select 'éab secret cd' text, array(named_struct('kind', 'a', 'start', 4, 'end', 8),"
                     " named_struct('kind', 'b', 'start', 6, 'end', 10)) secrets union all select 'plain', array()")
    assert [r[0] for r in data.select(secret_scan.redact(F.col("text"), F.col("secrets"))).collect()] == ["éab [secret] cd", "plain"]


def test_shards_are_even_and_stay_when_rebalanced(spark, tmp_path):
    rng = random.Random(SEED)
    docs = rows(spark, ODD + [prose(rng, rng.randrange(1, 30)) for _ in range(3000)])
    loads = sharding.slot_loads(docs)
    placed = sharding.balance(loads, 8)
    sharding.save_map(spark, placed, str(tmp_path / "map"), 1)
    assert sharding.load_map(spark, str(tmp_path / "map"), 1) == placed
    found = sharding.assign(docs, placed, loads).withColumn("size", sharding.record_bytes(F.col("text"))).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == docs.count() and sizes.max() < 1.01 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").position)
    for shards in (9, 7):
        edited = sharding.rebalance(placed, loads, shards)
        moved = sum(loads[k][0] for k in loads if edited[k] != placed[k])
        totals = collections.Counter()
        for k in loads:
            totals[edited[k]] += loads[k][0]
        assert set(edited.values()) <= set(range(shards)) and moved < 1.3 * sizes.sum() / min(shards, 8)
        assert max(totals.values()) < 1.05 * sum(totals.values()) / shards


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rng = random.Random(SEED)
    base = [prose(rng, n) for n in (3, 30, 80, 200, 200)]
    texts = list(ODD) * 2 + ["One TWO", "one two three"]
    for text in base * 14:
        words = text.split()
        for _ in range(rng.randrange(0, max(2, len(words) // 14))):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(rows(spark, texts), size=size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_no_rows_and_null_ids(spark):
    assert near_duplicates.near_duplicates(rows(spark, ["x"]).limit(0)).count() == 0
    data = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicates(data).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True)]
