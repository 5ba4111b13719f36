"""Embedding and page jobs against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrail.llm import html_text, neighbours, quantized_dedup


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 12))
    points[200:260] = points[:60] + rng.normal(size=(60, 12)) * 0.08
    points[260:270] = points[0]
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    rows += [(900, None, 0), (901, [0.0] * 12, 0), (902, [float("nan")] + [1.0] * 11, 0), (903, [None] + [1.0] * 11, 1),
             (904, points[0].tolist(), None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)


def test_linked_vectors_match_brute_force(vectors):
    rows = vectors.collect()
    good = {r.vec_id: np.array(r.embedding) for r in rows if r.vec_id < 900}
    label = {r.vec_id: r.label for r in rows}
    cosine = lambda a, b: good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b])
    links = {a: {b for b in good if b != a and label[a] == label[b] and cosine(a, b) >= 0.98} for a in good}
    group = {a: a for a in good}
    for _ in range(20):
        group = {a: min([group[a], *(group[b] for b in links[a])]) for a in good}
    found = {r.id: (r.n_links, r.component) for r in quantized_dedup.near_duplicate_vectors(
        vectors, "vec_id", "embedding", "label").collect()}
    want = {a: (len(links[a]), group[a]) for a in good} | {i: (0, i) for i in range(900, 905)}
    assert found == want
    # About 20 lists, from combinations of three centres each for three stretches of the vectors.
    many = quantized_dedup.near_duplicate_vectors(vectors, "vec_id", "embedding", "label", list_rows=10, most_centres=4)
    assert {r.id: (r.n_links, r.component) for r in many.collect()} == want
    assert quantized_dedup.near_duplicate_vectors(vectors.limit(0), "vec_id", "embedding", "label").count() == 0


def test_a_vector_is_sent_to_few_lists(spark, monkeypatch):
    """Unrelated vectors spread over ten labels meet within their label, not list by list."""
    rng = np.random.default_rng(6)
    rows = spark.createDataFrame([(i, p.tolist(), i % 10) for i, p in enumerate(rng.normal(size=(6000, 32)))],
                                 "id long, v array<float>, label int")
    sent, meet = [], quantized_dedup.meet_in_blocks

    def counted(members, visitors, *rest):
        sent.append(members.count() + visitors.count())
        return meet(members, visitors, *rest)

    monkeypatch.setattr(quantized_dedup, "meet_in_blocks", counted)
    found = quantized_dedup.near_duplicate_vectors(rows, "id", "v", "label")
    assert found.count() == 6000 and sum(sent) <= 3 * 6000


def test_neighbours_are_exact_in_one_part(vectors):
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, "vec_id", "embedding", k=5).collect()
    points = {r.vec_id: np.array(r.embedding) for r in vectors.collect() if r.vec_id < 900 or r.vec_id == 904}
    for query in range(0, 400, 50):
        want = sorted((float(np.linalg.norm(points[query] - p)), i) for i, p in points.items() if i != query)[:5]
        got = sorted((r.rank, r.id, r.score) for r in found if r.query_id == query)
        assert [i for _, i, _ in got] == [i for _, i in want]
        assert [s for _, _, s in got] == pytest.approx([s for s, _ in want], abs=1e-12)
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True), "vec_id", "embedding").count() == 0


def test_tiny_vectors_have_a_direction(spark):
    # Made-up vectors whose squares are too small for a double.
    rows = [(1, [3e-200, 4e-200], 0), (2, [3.0, 4.0], 0), (3, [4.0, -3.0], 0)]
    found = quantized_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "vec_id", "embedding", "label")
    assert {r.id: (r.n_links, r.component) for r in found.collect()} == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_parts_cut_twice_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] * 2 + rng.normal(size=(3000, 16)) * 0.5
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("id") % 60 == 0, "id", "v", part_rows=100, most_parts=4).collect()
    hits = 0
    for query in range(0, 3000, 60):
        away = ((points - points[query]) ** 2).sum(1)
        away[query] = np.inf
        hits += len(set(np.argsort(away)[:10]) & {r.id for r in found if r.query_id == query})
    assert len(found) == 500 and hits >= 450


def test_learned_parts_reach_the_recall():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] * 2 + rng.normal(size=(4000, 16)) * 0.5
    router = neighbours.fit_router(points[:2000], 16)
    chance = router(points)
    home, sums = chance.argmax(1), np.cumsum(np.sort(chance, 1)[:, ::-1], 1)
    order = np.argsort(-chance, 1)
    hits = 0
    for q in range(0, 4000, 40):
        away = ((points - points[q]) ** 2).sum(1)
        away[q] = np.inf
        visited = set(order[q][:1 + (sums[q][:-1] < neighbours.COVER).sum()])
        hits += sum(home[i] in visited for i in np.argsort(away)[:10])
    assert hits / 1000 >= 0.9
    sizes = np.bincount(neighbours.balanced_parts(points[:800], neighbours.neighbour_graph(points[:800]), 8), minlength=8)
    assert sizes.max() <= 105


PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<nav><a href="/">Home</a></nav><div class="ad">Buy</div>{body}<section><div>Read our newsletter</div></section>
<footer>&copy; site</footer></body></html>"""


def test_main_text_without_template(spark):
    # Pages made up for the test; the section recurs on every page of the host.
    article = '<article><h1>Title&nbsp;{0}</h1><p>One <b>two</b><br>three &amp; {0}.<p>Four\n five<div id="comments">Nice!</div></article>'
    rows = [(i, f"https://Site.example/{i}", PAGE.format(body=article.format(i))) for i in range(6)]
    rows += [(i, f"https://site.example/{i}", PAGE.format(body=f"<div><p>Plain text {i}, which is the longest by far here.</p></div>"))
             for i in range(6, 9)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://h.example", "no <b>markup"), (23, "http://h.example", "<p>a<p class='b>c"),
             (0, "https://Site.example/0", rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in html_text.main_text(pages).collect()}
    assert found[3] == "Title 3\n\nOne two three & 3.\n\nFour five"
    assert found[7] == "Plain text 7, which is the longest by far here."
    assert (found[20], found[21], found[22]) == ("", "", "no markup")
    assert html_text.main_text(pages).count() == len(rows) and html_text.main_text(pages.limit(0)).count() == 0


def test_articles_under_many_urls_stay(spark):
    # Made-up articles of three equal sections; the first has six URLs with a tracking parameter.
    article = lambda i: "<article>" + "".join(f"<section><p>Part {part} of story {i}.</p></section>" for part in "abc") + "</article>"
    page = lambda i, url: f'<body><div>Site menu</div>{article(i)}<a href="{url}"></a></body>'
    urls = [(0, f"https://site.example/0?from={n}") for n in range(6)] + [(i, f"https://site.example/{i}") for i in range(1, 70)]
    rows = [(i, url, page(i, url)) for i, url in urls]
    # Six pages that show the second article beside other text.
    rows += [(1, f"https://site.example/1/{n}", page(1, "") + f"<p>Printed {n} times</p>") for n in range(6)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    assert all(r.main_text == "\n\n".join(f"Part {part} of story {r.page_id}." for part in "abc") for r in found)


def test_boxes_of_a_large_host_go_without_telling_names(spark):
    """A made-up host of 1,000 pages shows one unlabelled box on 90 of them."""
    box = "<div><p>Our shop opens at nine.</p></div>"
    rows = [(i, f"https://big.example/{i}", f"<body><div><p>Story {i} is told here at some length.</p></div>{box if i < 90 else ''}</body>")
            for i in range(1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert all(r.main_text == f"Story {r.page_id} is told here at some length." for r in html_text.main_text(pages).collect())
    without = html_text.main_text(pages, recurring=10_000).where("main_text LIKE '%opens at nine%'")
    assert without.count() == 90
