"""Vector and page operators, and the pipeline, on small rows made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chairtime.llm import components, main_text, top_k, vector_groups

ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [float("inf")] * 8]


def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    near = np.repeat(base, 20, axis=0) + rng.normal(scale=0.25, size=(240, 8))
    data = [list(map(float, v)) for v in np.concatenate([near, np.tile(base[0], (40, 1))])] + ODD
    return spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>"), data


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL_ROWS", 40)  # several pivots, and cells of several blocks
    rows, data = vectors(spark)
    ids = [i for i, v in enumerate(data) if usable(v) and any(v)]
    x = np.array([data[i] for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    group = np.array(ids)
    for _ in ids:
        group = np.minimum(group, np.where(linked, group, len(data)).min(axis=1))
    expected = {i: (0, i, True) for i in range(len(data))} | {
        i: (int(n), int(g), int(g) == i) for i, n, g in zip(ids, linked.sum(axis=1), group, strict=True)}
    assert {r.vec_id: tuple(r)[1:] for r in vector_groups.vector_groups(rows).collect()} == expected


def test_vector_groups_of_no_vectors(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_groups.vector_groups(rows).collect()] == [(1, 0, 1, True)]
    assert vector_groups.vector_groups(rows.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 90)
    rows, data = vectors(spark)
    ints = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(data) if usable(v)}
    expected = []
    for q in (i for i in ints if i % 10 == 0):
        best = sorted(((-int(ints[q] @ v), i) for i, v in ints.items() if i != q))[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_k.top_k(rows, rows.filter("vec_id % 10 = 0")).collect())) == expected
    assert top_k.top_k(rows, rows.limit(0)).count() == 0
    assert top_k.top_k(rows.filter("vec_id in (0, 1)"), rows.filter("vec_id = 0")).count() == 1


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 199)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 199: 199, 200: 199}


def page(body):
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_texts_of_pages_are_not_shuffled(spark):
    data = [(k, "http://a.example/", f"<p>Text {k}</p>") for k in range(20)]
    found = main_text.main_text(spark.createDataFrame(data, "page_id long, url string, html string"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for templates of many pages
    try:
        plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and "Bucketed: true" in plan
        assert {(r.page_id, r.text) for r in found.collect()} == {(k, f"Text {k}") for k in range(20)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_main_text_of_marked_articles(spark):
    html = page(
        "<script>var t='</p>';</script><header>Site</header><nav><ul><li>Home</ul></nav><div class='ad big'>Buy</div>"
        "<article><header><h1>A &amp; B</h1></header><p>One <b>bo</b>ld<br>line\n end<p>Two &lt;x&gt;<aside>see also</aside>"
        "<form>Name</form><!-- no --><p>Three</p><section id=comments><p>Nice!</p></section></article><footer>&copy; x")
    data = [(1, "http://a.org/x", html, "x"), (2, None, None, "x"), (3, "http://b.org", "", "x"), (4, "b", "plain < text", "x"), (1, "http://a.org/x", html, "x")]
    found = main_text.main_text(spark.createDataFrame(data, "page_id long, url string, html string, text string")).collect()
    text = "A & B One bold line end Two <x> Three"
    assert sorted((r.page_id, r.text) for r in found) == [(1, text), (1, text), (2, ""), (3, ""), (4, "plain < text")]


def test_template_of_a_site_is_removed(spark):
    data = [(k, f"https://u@Site.org:80/{k}", page(f"<div>All rights <i>reserved</i></div><div><p>Own text {k}</p></div>")) for k in range(10)]
    data += [(20 + k, f"http://few.org/{k}", page(f"<div>All rights</div><p>Text {k}</p>")) for k in range(3)]
    data += [(40 + k, "http://copies.org/", page("<div>Same page</div>")) for k in range(12)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(data, "page_id long, url string, html string")).collect()}
    assert found == ({k: f"Own text {k}" for k in range(10)} | {20 + k: f"All rights Text {k}" for k in range(3)}
                     | {40 + k: "Same page" for k in range(12)})


def test_text_that_recurs_on_a_few_pages_of_a_large_site_is_kept(spark):
    data = [(k, "http://large.org/", page(f"<div>Imprint</div><p>Dish {k}</p><ul><li>{'Salt' if k < 12 else f'Spice {k}'}</li></ul>"))
            for k in range(40)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(data, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Dish {k} " + ("Salt" if k < 12 else f"Spice {k}") for k in range(40)}


def test_template_goes_before_names_are_asked(spark):
    """Menus that many pages share are template, in two variants too; adverts that change go by their name."""
    data = [(k, "http://menus.org/", page(f"<nav>{('Home News', 'News Home')[k % 2]}</nav><article>Story {k}</article><div class='ad'>Buy {k + 10}</div>"))
            for k in range(20)]
    for site, pages in (("template", data), ("few pages", data[:5])):
        got = main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
        assert {r.page_id: r.text for r in got} == {k: f"Story {k}" for k, _, _ in pages}
        menu, advert = len("Home News"), len("Buy 10")
        want = (menu, advert) if site == "template" else (0, menu + advert)
        extra = {(r.template_chars - want[0], r.named_chars - want[1]) for r in got}
        assert len(extra) == 1 and min(extra.pop()) >= 0  # the pages' frame has text of its own


def test_nothing_in_a_marked_article_is_template(spark):
    body = "<div>Same story</div><ul><li>Salt</li></ul><table><tr><td>Yes</td></tr></table><figure><figcaption>Map</figcaption></figure>"
    data = [(k, "http://a.org/", page(f"<div>Imprint</div><div><article><h1>Title {k}</h1>{body}</article></div>")) for k in range(12)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(data, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k} Same story Salt Yes Map" for k in range(12)}


@pytest.mark.parametrize("body, text", [
    ("<div class='content no-sidebar'><p>Story</p></div><div class='sidebar left'>Links</div>", "Story"),
    ("<main class=with-sidebar><p>Story</p><div id='comments'>Nice</div></main>", "Story"),
    ("<article class='post has-comments'>Story<div class='cookie-banner'>Accept</div></article>", "Story"),
    ("<div data-id='share' class='x'>Story</div>", "Story"),
    # Boilerplate by name, but the page's only article is in it.
    ("<div class='widget'>Links<article>Story<p>End</article>Links</div>", "Story End"),
    ("<form id=all><nav>Home</nav><main class='sidebar'>Story</main></form>", "Story"),
    ("<main><h1>Title</h1><div class='widget'><article>Story</article></div></main>", "Title Story"),
    ("<article class='share'>Story</article>", "Story"),
    # Articles in boilerplate beside the page's own text.
    ("<article>Story</article><section class='comments'><article>Nice</article></section>", "Story"),
    ("<article>Story<section class='comments'><article>Nice</article></section></article>", "Story"),
    ("<main>Story</main><aside><article>Teaser</article></aside>", "Story"),
    ("<div>Story</div><aside><article>Teaser</article></aside>", "Story Teaser"),
])
def test_names_that_leave_an_element_out(body, text):
    assert " ".join(main_text.parse(page(body)).named_main) == text


@pytest.mark.parametrize("piece", [
    "<div>x", "<a ", "<a '", '<p "<b>', "<!", "<script ", "<div></b>", "<b><div></div>", "<nav><article>", "<li><b>", "</", "<svg></svg "])
def test_a_megabyte_of_broken_markup_takes_seconds(piece):
    start = time.perf_counter()
    main_text.parse("<p>Start</p>" + piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 30


def test_a_tag_without_end_is_text():
    assert main_text.parse("<p>1 <b and</p><p>2</p> 3 <i").named_main == ["1", "2", "3 <i"]
    assert main_text.parse("<p>One</p><a href='x <p>two</p>").named_main == ["One", "<a href='x", "two"]


def test_pipeline_stages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept.checkpoint()
    # The masked texts hold no secret any more, and every document that is left is packed.
    assert docs.filter(F.col("text").rlike("AKIA[A-Z0-9]{12}|[0-9a-f]{32}")).count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
    odd = spark.createDataFrame([(None, None), (None, "a"), (1, ""), (1, "")], "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("s"), "n_chars": F.lit(None).cast("long")})
    assert corpus_pipeline.drop_near_duplicates(spark, odd, root).count() == 3
    assert corpus_pipeline.mask_secrets(spark, odd, root).count() == 4


def test_different_texts_under_one_id_are_not_near_duplicates(spark):
    story, other = " ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(60))
    data = [(1, story), (2, story + " end"), (2, other), (2, other), (3, "short one"), (3, "short two"), (None, story)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(data, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, story), (2, other), (3, "short one"), (3, "short two"), (None, story)], key=str)
