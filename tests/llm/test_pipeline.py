"""Every stage of the corpus pipeline on odd rows and on an empty table."""

from __future__ import annotations

import corpus_pipeline
import pytest

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, rows):
    """Made-up documents with nulls, empty texts, copies and a few long texts, in the columns of a corpus."""
    rows = [r[:5] for r in rows] + [(1000 + i, f"the house and the river of town {i % 40} " * 5, "en", "s1", 1) for i in range(80)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_a_stage_keeps_columns_and_adds_no_row(spark, corpus, name):
    found = STAGES[name](spark, corpus, "")
    assert found.columns == corpus.columns
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) <= corpus.count()
    assert {r.doc_id for r in corpus.collect()} >= set(ids)
    assert STAGES[name](spark, corpus.limit(0), "").count() == 0


def test_near_duplicate_stage_keeps_one_of_each_group(spark, corpus):
    found = STAGES["near-duplicate removal"](spark, corpus, "")
    assert found.where("doc_id >= 1000").count() == 40


def test_packing_places_every_piece(spark, corpus):
    found = STAGES["packing"](spark, corpus, "").collect()
    assert {r.doc_id for r in found} == {r.doc_id for r in corpus.collect()}
    assert all(len(r.ids) == 4 * r.length for r in found)
    used = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048
    assert STAGES["packing"](spark, corpus.limit(0), "").count() == 0
