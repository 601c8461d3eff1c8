"""Vector search and grouping against brute force; main text on labelled layouts."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripfare.llm import components, maintext, neighbours, vectordedup
from tripfare.llm.layouts import CONTENT, labelled_pages

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: clusters, equal ones, and unusable ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = np.float32(np.repeat(centres, 15, 0) + rng.normal(size=(180, 16)) * 0.25)
    x[30:40] = x[30]
    rows = [(i, v.tolist(), None if i % 17 == 0 else i % 2, "x") for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [1.0, None] + [1.0] * 14, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, []]
    return rows + [(200 + i, v, 1, "x") for i, v in enumerate(odd)]


def usable(rows):
    return [(i, np.array(v, float), l) for i, v, l, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]


def test_neighbours_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 32)
    table = spark.createDataFrame(vectors, SCHEMA)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, 7).collect()
    good = usable(vectors)
    want = []
    for q, x, _ in good:
        if q % 10 == 0:
            near = sorted((float(np.sqrt(((x - y) ** 2).sum())), i) for i, y, _ in good if i != q)[:7]
            want += [(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    assert [r[:3] for r in sorted(map(tuple, found))] == [w[:3] for w in want]
    assert [r[3] for r in sorted(map(tuple, found))] == pytest.approx([w[3] for w in want], rel=1e-14)


def test_blocks_are_compared_without_copies_for_each_comparison(spark, monkeypatch, tmp_path):
    """Four times the blocks must not multiply the rows that are stored on the way."""
    rng, stored = np.random.default_rng(4), []
    monkeypatch.setattr(vectordedup, "TILE_ROWS", 50)
    keep = vectordedup.durable
    monkeypatch.setattr(vectordedup, "durable", lambda df: stored.append(keep(df)) or stored[-1])
    x = np.float32(rng.normal(size=(800, 8)))
    table = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(x)], SCHEMA)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    found = {r.vec_id: r.n_links for r in vectordedup.link_vectors(table).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.93).sum(1) - 1).tolist()))
    packed = [df for df in stored if "x" in df.columns]
    assert sum(len(r.rep) // 8 for df in packed for r in df.collect()) == 800


@pytest.mark.parametrize("cell_rows", [4096, 20])
def test_vector_groups_match_brute_force(spark, vectors, monkeypatch, cell_rows):
    monkeypatch.setattr(vectordedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vectordedup, "TILE_ROWS", cell_rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectordedup.link_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    good, group, links = usable(vectors), {v[0]: v[0] for v in vectors}, {v[0]: 0 for v in vectors}
    near = [(i, j) for i, x, a in good for j, y, b in good if i != j and a is not None and a == b and x @ y >= 0.93 * np.sqrt((x @ x) * (y @ y))]
    for i, _ in near:
        links[i] += 1
    for _ in range(10):
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    assert found == {i: (links[i], group[i], group[i] == i) for i in group}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectordedup.link_vectors(empty).count() == 0
    assert neighbours.nearest_neighbours(empty, F.lit(True)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 90), (None, 3), (5, 5)], "a long, b long"))
    found = {r.node: r.component for r in components.component_ids(chain, "a", "b").collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 90, 90: 90}


def test_main_text_of_a_page(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
        "<div class=ad>Buy now.</div><article><h1>A &amp; B</h1><p>First   part of\n the text, long enough to be read.<p>Second <b>part</b>,<br>with a break.</article>"
        "<div class='comments'><div>Ann <p>I like this page.</p></div></div><footer>&copy; site</footer>"
    )
    rows = [(1, page, "u"), (2, None, "u"), (3, "", "u"), (4, "<nav><a href=x>only</a></nav>", None)]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in maintext.extract_main_text(table).collect()}
    want = "A & B\nFirst part of the text, long enough to be read.\nSecond part, with a break."
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


@pytest.mark.parametrize(
    "html, want",
    [
        ("<html><head><meta charset=x><title>T</title><script>'<p>'</script><p>One<p>Two", ["One", "Two"]),
        ("<p>Sum <math><mi>a</mi>+<mi>b</mi></math> here</p>", ["Sum a+b here"]),
        ("<div>One <button>Buy</div><p>Two</p>", ["One", "Two"]),
        ("<div><select><option>a</div><p>Two</p>", ["Two"]),
        ("<div>One <svg><text>x</text><p>Two</p></div><p>Three</p>", ["One", "Two", "Three"]),
        ("<div>One <object><div>no</div></object> more</div><p>Two</p>", ["One more", "Two"]),
        ("<div>One <object><p>no<p>no</div><p>Two</p>", ["One", "Two"]),
    ],
)
def test_silent_elements_hide_no_other_text(html, want):
    assert [text for _, text in maintext._Tree(html).texts] == want


@pytest.mark.parametrize("part", ["<a ", "<div class='x", "<!-- ", "</p", '<p title="', "<!x "])
def test_pages_of_unclosed_tags_take_seconds(part):
    begin = time.monotonic()
    tree = maintext._Tree("<p>Text</p>" + part * (5_000_000 // len(part)))
    assert tree.texts[0][1] == "Text" and time.monotonic() - begin < 20


def test_a_comment_without_an_end_hides_the_rest():
    assert [text for _, text in maintext._Tree("<p>One</p><!-- two <b>three</b> four").texts] == ["One"]


def test_a_page_may_use_the_training_mark_for_itself():
    page = "<article{}><h1>Title</h1><p>A text that is long enough to be read.</p></article>"
    plain, marked = maintext.page_texts([page.format(""), page.format(' data-part="header"')], maintext.train_main_text_model())
    assert marked == plain != ""


def test_main_text_on_held_out_layouts():
    pages = labelled_pages(150, seed=77)
    trees = [maintext._Tree(p) for p in pages]
    want = ["\n".join(t for at, t in tree.texts if tree.labels[at] == CONTENT) for tree in trees]
    bare = [re.sub(r' data-part="\d"', "", p) for p in pages]
    found = maintext.page_texts(bare, maintext.train_main_text_model())
    assert np.mean([f == w for f, w in zip(found, want)]) > 0.85


def test_no_main_text_below_a_part_around_it():
    scores = np.array([[0, -5, -5], [-5, -4, 0], [-5, 0, -0.5]], float)
    assert maintext.consistent_labels([-1, 0, 1], scores)[1:] == [2, 2]
