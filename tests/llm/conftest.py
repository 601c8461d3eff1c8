"""Small made-up texts for the training-data operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, `rank up` string, component_id long"


def made_up_rows() -> list[tuple]:
    """Documents invented for the tests: copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    lines = lambda n: "\n".join(" ".join(word() for _ in range(9)) for _ in range(n))
    shared, base = lines(4), lines(12)
    texts = [lines(rng.randint(1, 9)) for _ in range(12)]
    texts += [base, base, base.replace(" ", "  "), base + " one more", base.upper(), lines(3) + "\n" + shared, shared + "\n" + lines(2)]
    texts += [None, "", " \n\t ", "one", "one two three", "12 34 !", "a b", "<|endoftext|> x", "x" * 50_000, "same word " * 3000, lines(700)]
    return [(i * 3, t, ["en", "fr", None][i % 3], None if i % 5 == 0 else f"s{i % 4}", None, 1.0, "x", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
