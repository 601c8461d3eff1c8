"""The document operators against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripfare.llm import exchange, langid, linededup, lmscore, mixing, packing, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("block", [1 << 30, 2000])
def test_repeated_passages_match_a_plain_scan(docs, rows, monkeypatch, block):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", block)
    found, seen = by_id(repeats.drop_repeated_passages(docs)), set()
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        left = " ".join(w for w, g in zip(words, gone) if not g)
        row = found[doc]
        assert (row.n_words, row.n_removed, row.text) == (len(words), sum(gone), left)
        assert row.kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


@pytest.mark.parametrize("nothing", [None, ""])
def test_a_passage_counts_from_its_first_word_after_an_empty_text(spark, nothing):
    passage = " ".join(f"w{i}" for i in range(20))
    table = spark.createDataFrame([(1, nothing), (2, passage), (3, passage)], "doc_id long, text string").coalesce(1)
    assert {d: r.n_removed for d, r in by_id(repeats.drop_repeated_passages(table)).items()} == {1: 0, 2: 0, 3: 20}


def test_a_block_may_have_more_distinct_words_than_there_are_characters():
    n = 1_200_000
    letters = np.concatenate([np.arange(1, n + 1), np.arange(n - 49, n - 24), np.arange(8, 27), [0]])
    gone = repeats.covered_places(letters, len(letters), np.array([n - 50]), np.array([n - 25]))
    assert np.flatnonzero(gone).tolist() == list(range(n, n + 25))


def test_passages_that_share_a_tile_are_told_apart():
    """Made-up word numbers: ten passages with the same middle; one occurs again, then parts of two others."""
    passages = [[*range(100 * k, 100 * k + 10), *range(1, 11), *range(100 * k + 10, 100 * k + 20), 0] for k in range(1, 11)]
    texts = [*passages[3], *passages[6][5:15], *passages[2][15:25], 0]
    letters = np.array([*texts, *sum(passages, [])])
    starts = len(texts) + 31 * np.arange(10)
    gone = repeats.covered_places(letters, len(texts), starts, starts + 30)
    assert np.flatnonzero(gone).tolist() == list(range(30))


def test_equal_hashes_of_different_passages_remove_nothing(spark, monkeypatch):
    """With two bits of each hash nearly all windows collide, within blocks and between them."""
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 1000)
    table = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(20)], "doc_id long, text string")
    assert {r.n_removed for r in repeats.drop_repeated_passages(table, hash_bits=2).collect()} == {0}
    again = table.union(table.selectExpr("doc_id + 20", "text"))
    assert sum(r.n_removed for r in repeats.drop_repeated_passages(again).collect()) == 20 * 60


def test_repeated_lines_match_a_plain_scan(docs, rows):
    found, seen = by_id(linededup.drop_repeated_lines(docs)), set()
    assert set(docs.columns) < set(linededup.drop_repeated_lines(docs).columns)
    for doc, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if "".join(window).strip(" ") and window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        kept = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert (found[doc].text, found[doc].n_lines, found[doc].n_removed) == (kept, len(lines), len(gone))


def test_a_repeated_text_of_many_lines_takes_seconds(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    table = spark.createDataFrame([(1, text), (2, text + "\nlast"), (3, "\n".join(text.split("\n")[::2]))], "doc_id long, text string")
    begin = time.monotonic()
    found = by_id(linededup.drop_repeated_lines(table))
    assert time.monotonic() - begin < 60
    assert {d: r.n_removed for d, r in found.items()} == {1: 0, 2: 100_000, 3: 0}
    assert found[2].text == "last"


def test_language_scores_count_and_sum_as_defined(docs, rows):
    found = by_id(lmscore.score_texts(docs, F.col("doc_id") % 4 == 2))
    tokens = {d: [*WORD.findall((t or "").translate(LOWER)), None] for d, t, *_ in rows}
    counts = Counter(w for d, words in tokens.items() if d % 4 != 2 for w in words)
    n, v = sum(counts.values()), len(counts)
    for doc, words in tokens.items():
        r = found[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0 and math.isfinite(r.score)


def test_documents_without_an_id_are_scored_and_counted(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a"), (1, "a b c")], "doc_id long, text string")
    found = lmscore.score_texts(table, F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in found) == [(0, 2, 9), (0, 3, 9), (1, 4, 9)]


def test_interpolation_weights_prefer_the_estimate_that_predicts():
    estimates = np.array([[0.5, 0.01, 0.001], [0.0, 0.2, 0.001]])
    weights = lmscore.learn_weights(np.array([3, 4]), estimates, np.array([1000, 1000]))
    assert weights[3, 0] > 0.95 and weights[4, 1] > 0.95
    assert weights.sum(1) == pytest.approx(np.ones(len(weights)))


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Texts made up for this test, from two small word lists.
    lists = {"xx": "the and with from house river tion ing".split(), "yy": "și nu este pentru casă râu ție ești".split()}
    rng = np.random.default_rng(0)
    made = [(i, " ".join(rng.choice(lists[l], 40)), l) for i in range(120) for l in [("xx", "yy")[i % 2]]]
    table = spark.createDataFrame([*made, (500, None, "xx"), (501, "123 !", None)], "doc_id long, text string, lang string")
    net = langid.fit_language_model(table.where("doc_id % 3 <> 0"))
    found = by_id(langid.identify_languages(table, net))
    assert all(found[i].lang_pred == l and 0 <= found[i].score <= 1 for i, _, l in made)
    assert {found[i].lang_pred for i in (500, 501)} == {"und"}


def test_a_language_of_copied_texts_is_learned(spark):
    """Made-up texts: many different ones of one language, three of another copied over and over."""
    one = [f"the house number {i} and the river" for i in range(1500)]
    two = ["și nu este pentru casă", "râul este lângă o pădure", "nu știu ce este acolo"] * 2000
    table = spark.createDataFrame([(t, "xx") for t in one] + [(t, "yy") for t in two], "text string, lang string")
    net = langid.fit_language_model(table)
    assert net.languages == ["xx", "yy"]
    asked = spark.createDataFrame([("este o casă și nu un râu", 1), ("the river and the house", 2)], "text string, id int")
    assert {r.id: r.lang_pred for r in langid.identify_languages(asked, net).collect()} == {1: "yy", 2: "xx"}


def test_packed_pieces_rebuild_every_document(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    coder = tokenizers.Tokenizer.from_file(packing.tokenizer_file())
    pieces = packing.pack_pieces(packing.token_pieces(docs, packing.tokenizer_file()).cache())
    parts = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for doc, text, *_ in rows:
        own = [r for r in parts if r.doc_id == doc]
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(r.ids for r in own) == ids
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids) // 4 for r in own)
    filled = Counter()
    for r in sorted(parts, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.CAPACITY


def test_token_ids_equal_those_of_whole_texts():
    """Texts made up of signs, marks and letters that a tokenizer parts, joins or folds."""
    rng = random.Random(5)
    texts = ["", "It's the CAT's <|endoftext|> x<|startoftext|>,y <|ENDOFTEXT|>", "“Hé”, l’été… 12,5€ don't 'sam", "İstanbul क़x é,", "≠ a≠b"]
    texts += ["".join(rng.choices("abcB'’é\u0301\u0307.,<|>9٣ \n क़İs t中🙂ß\x85", k=rng.randint(0, 40))) for _ in range(3000)]
    coder = packing.WordTokenizer(packing.tokenizer_file())
    flat, sizes = coder.encode(pa.array(texts))
    ends = np.cumsum([0, *sizes]).tolist()
    for text, begin, end in zip(texts, ends, ends[1:]):
        assert flat[begin:end].tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_fills_use_every_piece_once():
    counts = {2000: 5, 1024: 7, 700: 3, 48: 9, 1: 2}
    plan, used = packing.plan_fills(counts), Counter()
    for fill, times in plan:
        assert sum(n * k for n, k in fill.items()) <= packing.CAPACITY
        for n, k in fill.items():
            used[n] += k * times
    assert used == counts
    assert plan[0] == ({2000: 1, 48: 1}, 5)
    assert packing.plan_fills({1000: 1, 900: 1, 24: 1}) == [({1000: 1, 900: 1, 24: 1}, 1)]


def test_a_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "l0 string, l1 string, tokens long")
    found = {r.l1: r.budget for r in mixing.leaf_budgets(leaves, ["l0", "l1"], 400, {}).collect()}
    assert found == pytest.approx({"x": 10, "y": 190, "z": 200})
    found = {r.l1: r.budget for r in mixing.leaf_budgets(leaves, ["l0", "l1"], 400, {("b",): 0.0}).collect()}
    assert found == pytest.approx({"x": 10, "y": 390, "z": 0})
    # "b" can't use what its child of weight 0 could hold, so "a" gets it.
    leaves = spark.createDataFrame([("a", "x", 350), ("b", "y", 50), ("b", "z", 1000)], "l0 string, l1 string, tokens long")
    found = {r.l1: r.budget for r in mixing.leaf_budgets(leaves, ["l0", "l1"], 400, {("b", "z"): 0.0}).collect()}
    assert found == pytest.approx({"x": 350, "y": 50, "z": 0})


def test_mixture_takes_each_group_up_to_its_budget(spark):
    made = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'rare', 'common') as source", "repeat('w', 40) as text", "1 as epochs")
    mixed = mixing.mix_sources(made, {"source": F.col("source")}, mixing.approximate_tokens(), share=0.6, max_epochs=2)
    used = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("epochs").alias("n")).collect()}
    assert used == {"rare": 1200, "common": 1200}


def test_mixing_decides_repeated_and_missing_ids_alike(spark):
    made = spark.range(600).selectExpr("if(id % 3 = 0, 5, if(id % 7 = 0, null, id)) as doc_id", "repeat('x', 40) as text", "id % 2 as source", "id")
    mixed = mixing.mix_sources(made, {"source": F.col("source")}, mixing.approximate_tokens(), share=0.5)
    assert mixed.columns == [*made.columns, "epochs"] and mixed.count() == mixed.select("id").distinct().count()
    for repeated in ("doc_id = 5", "doc_id is null"):
        used = mixed.where(repeated).groupBy("source").count().collect()
        assert all(r["count"] == made.where(repeated).where(F.col("source") == r.source).count() for r in used)
