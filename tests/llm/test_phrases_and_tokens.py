"""Phrases, periodic runs and token counts against plain versions, with odd texts and forced collisions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripfare.llm import exchange, phrases, tokencount, wordruns


def plain_phrases(rows, least, top):
    """The same report by counting every phrase in dictionaries."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts.update((lang or "und", tuple(w[i : i + n])) for n in range(1, 5) for i in range(len(w) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    longer = {}
    for (lang, p), a in found.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                longer[lang, p[i : i + n]] = max(a, longer.get((lang, p[i : i + n]), 0))
    out = {}
    for (lang, p), a in found.items():
        if 100 * longer.get((lang, p), 0) >= 80 * a:
            continue
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return [(lang, i, p.decode(), -a, l, r, words[lang], -s) for lang, ps in out.items() for i, (s, a, p, l, r) in enumerate(sorted(ps)[:top], 1)]


@pytest.fixture(scope="module")
def chatter():
    """Made-up texts of few words, so that phrases repeat."""
    rng = random.Random(4)
    words = ["new", "York", "york", "city", "the", "of", "é", "a.b", "x\ty", "yes!", "no\n", "end ,", "wait;", "Ab", "ab"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    return [(i, t, rng.choice(["en", "fr", None])) for i, t in enumerate([*texts, *texts[:40], None, "", " ", "the city of new york " * 400])]


def test_phrases_match_plain_counts(spark, chatter, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(exchange, "SHARD_KEYS", 500)
    docs = spark.createDataFrame(chatter, "doc_id long, text string, lang string")
    found = sorted(map(tuple, phrases.mine_phrases(docs, least=12, top=40).collect()))
    assert found == sorted(plain_phrases([r[1:] for r in chatter], 12, 40))
    assert len(found) > 50


def test_shared_fingerprints_change_no_count(spark, chatter):
    docs = spark.createDataFrame(chatter, "doc_id long, text string, lang string")
    docs = docs.selectExpr("coalesce(text, '') as text", "coalesce(lang, 'und') as lang", "doc_id % 5 as block")
    exact, coarse = (sorted(map(str, phrases.phrase_counts(docs, 3, 10, bits).collect())) for bits in (64, 8))
    assert exact == coarse and len(exact) > 50


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(phrases, "word_hashes", lambda words: (words.ends - words.starts).astype(np.uint64))
    block = phrases._Block(pa.table({"text": ["ab cd ab", "cd xyz"], "lang": ["en", "en"]}))
    assert block.word.tolist() == [0, 1, 0, 1, 4]
    assert block.texts(np.array([0, 1]), 2).to_pylist() == ["ab cd", "cd ab"]


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.mine_phrases(empty).count() == 0


def plain_runs(w):
    """Start, length and smallest period of each run, by trying every period at every place."""
    runs = {}
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i + q < len(w):
            a = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i > a and i + q - a >= max(24, 3 * q):
                runs.setdefault((a, i + q - a), q)
            i += i == a
    return sorted((a, n, q) for (a, n), q in runs.items())


def test_runs_match_every_period_tried(spark):
    rng, texts = random.Random(8), []
    for _ in range(250):
        w = []
        while len(w) < 150:
            block = [rng.choice("abc" if rng.random() < 0.5 else "ab") for _ in range(rng.choice([1, 2, 7, 8, 9, 11, 12, 23, 24, 31, 48]))]
            w += (block * rng.choice([1, 2, 3, 4, 6]))[: -rng.randint(1, len(block)) or None]
        texts.append(" ".join(w))
    texts += [None, "", "one", "a " * 23, "a " * 24, "\n".join(["x y"] * 40)]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = wordruns.collapse_runs(docs).collect()
    want = []
    for i, text in enumerate(texts):
        w = (text or "").split()
        runs = plain_runs(w)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        want.append((i // 2, len(w), runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found) == sorted(want)
    assert sum(len(w[2]) for w in want) > 300
    report = {tuple(r)[1:5] for r in wordruns.run_report(docs).collect()}
    assert (0, None, None, None) in report and (1, 0, 24, 1) in report


def test_a_long_text_of_few_words_takes_seconds():
    sequence = np.tile(np.arange(1, 2001, dtype=np.uint64), 500)
    assert wordruns.periodic_runs(sequence, len(sequence)) == [(0, 1_000_000, 2000)]


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", ".", ",", "|", "<|", "<|endoftext|>", "'s", "a", "Word", " word", "12", "é", "à ", "р ", "\u00a0", "\u2003", "\u3000", "\u180e", "\u200b", "\x1c", "\x85", "中", "“", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(8000)]
    texts += [None, "", " ", "x" * 50_000, "word, " * 30_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokencount.count_tokens(docs, file).collect()}
    whole = Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == {i: (len((t or "").encode()), len(e)) for i, (t, e) in enumerate(zip(texts, whole))}
    assert tokencount.count_tokens(docs.limit(0), file).count() == 0
