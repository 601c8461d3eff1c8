"""Token counts of texts, without their token ids.

Byte-level tokenizers first cut a text into pre-tokens, which no token crosses.
A text's count is therefore a sum over its distinct pre-tokens: the pieces of
each, times how often the text has it.  A worker counts the pieces of a distinct
pre-token once and remembers them, so the slow merge rules run on the words of a
corpus instead of its whole length.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.words import Words, text_bytes, text_slices, word_hashes

#: Pre-tokens that a worker remembers with their number of pieces.
REMEMBERED = 1_000_000
#: Text bytes whose pre-tokens are counted at once.
SLICE_BYTES = 1 << 20

#: White space beyond ASCII, and characters that some tables count as such.
_WIDE_SPACES = [chr(c).encode() for c in range(0x80, 0xD800) if chr(c).isspace()] + [c.encode() for c in "᠎​﻿"]
_VISIBLE = np.array([33 <= b <= 126 for b in range(256)])
#: Whether a character that starts with this byte is surely no white space.
_STARTS_VISIBLE = _VISIBLE | np.array([b >= 0xC2 and all(b != s[0] for s in _WIDE_SPACES) for b in range(256)])
#: The same for a character that ends with these two bytes.
_ENDS_VISIBLE = np.tile(_VISIBLE | (np.arange(256) >= 0x80), 256)
_ENDS_VISIBLE[[s[-2] << 8 | s[-1] for s in _WIDE_SPACES]] = False
_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
#: Signs that never share a token with a letter or digit before them; "|" and ">" may stand inside a special string.
_SIGN = _VISIBLE & ~_ALPHANUMERIC & ~np.isin(np.arange(256), list(b"'|>"))


def pre_tokens(column: pa.Array | pa.ChunkedArray) -> Words:
    """Cut texts where a byte-level tokenizer surely starts a token.

    That is at a single space between visible characters, on both sides of such a
    line feed, and at a sign after a letter or digit.  Everything else stays in
    one part, so the tokenizer itself decides where its character tables matter.
    """
    data, bounds = text_bytes(column)
    cut = np.zeros(len(data) + 1, np.bool_)
    cut[1:-1] = _ALPHANUMERIC[data[:-1]] & _SIGN[data[1:]]
    if len(data) > 2:
        before = data[:-2].astype(np.uint16)
        before[1:] |= data[:-3].astype(np.uint16) << 8
        single = _ENDS_VISIBLE[before] & _STARTS_VISIBLE[data[2:]]
        feed = single & (data[1:-1] == 10)
        cut[1:-2] |= feed | (single & (data[1:-1] == 32))
        cut[2:-1] |= feed
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cut[:-1])
    return Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds))


class PieceCounter:
    """Numbers of tokens by a tokenizer file; special strings in texts count as the library's default has it."""

    def __init__(self, file: str):
        # A task has one core, so the tokenizer's own threads only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces: dict[int, int] = {}

    def count(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The number of tokens of each text."""
        parts = pre_tokens(column)
        distinct, where, each = np.unique(word_hashes(parts), return_index=True, return_inverse=True)
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.pieces]
        if new:
            raw, at = parts.data, where[new]
            texts = [raw[a:b].tobytes().decode() for a, b in zip(parts.starts[at].tolist(), parts.ends[at].tolist())]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self.pieces.update(zip([keys[i] for i in new], map(len, found)))
        pieces = np.fromiter(map(self.pieces.__getitem__, keys), np.int64, len(keys))
        total = np.concatenate([[0], np.cumsum(pieces[each])])
        return np.diff(total[parts.first])


@lru_cache(maxsize=1)
def _counter(file: str) -> PieceCounter:
    """One counter for all tasks of a worker process, so that they share its pre-tokens."""
    return PieceCounter(file)


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer`` is the path of a byte-level tokenizer file.  No token is added
    to a text's own; a null or empty text has none.  Rows are independent: ids
    may repeat or be null, and an empty table gives an empty result.
    """

    def count(batches):
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = pa.array(_counter(tokenizer).count(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), found], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), size.alias("n_bytes"))
    schema = chosen.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    return chosen.mapInArrow(count, schema)


def token_counts(spark, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they pass a context of ``limit`` tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), file)
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
