"""Packing of tokenised documents into sequences of fixed length with little padding.

Documents are cut into full sequences and one remainder.  How remainders are
combined is planned on their length counts alone: a subset-sum bitset finds the
multiset of remaining lengths that fills a sequence closest to its capacity,
and the plan repeats it as often as the counts allow.  The documents then take
their places in parallel, by their rank among the remainders of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.lineage import durable
from tripfare.llm.words import LOWER, Words, split_words, text_slices, word_hashes

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Slices in which the remainders of one length are numbered.
RANK_SLICES = 256
#: Words a worker remembers with their token ids.
CACHED_WORDS = 1_000_000
#: Words that are handed to the tokenizer as one text.
LINE_WORDS = 256
#: Text bytes that are tokenised at once.
SLICE_BYTES = 1 << 19

_ALPHANUMERIC = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
#: Other ASCII characters but for the separators of words.
_SIGN = np.array([b < 128 and not chr(b).isalnum() and b != 32 and not 9 <= b <= 13 for b in range(256)])


def _tokenizer_words(column: pa.Array) -> Words:
    """Words with A-Z in lower case, cut where a sign follows an ASCII letter or digit.

    "here," and "here." then share the ids of "here".  A word with "<|" may hold
    a special token, which is matched as it is written, and stays whole.
    """
    words = split_words(column)
    raw, starts, ends = words.data, words.starts, words.ends
    begins, stops = np.zeros(len(raw) + 1, np.bool_), np.zeros(len(raw) + 1, np.bool_)
    begins[1:-1] = stops[1:-1] = _ALPHANUMERIC[raw[:-1]] & _SIGN[raw[1:]]
    data = LOWER[raw]
    for at in np.unique(np.searchsorted(starts, np.flatnonzero((raw[:-1] == ord("<")) & (raw[1:] == ord("|"))), "right") - 1).tolist():
        whole = slice(starts[at], ends[at])
        data[whole], begins[whole], stops[whole] = raw[whole], False, False
    begins[starts] = stops[ends] = True
    parts = np.flatnonzero(begins)
    return Words(data, parts, np.flatnonzero(stops), np.searchsorted(parts, np.append(starts, len(raw) + 1)[words.first]))


class WordTokenizer:
    """Token ids of whole texts from the ids of their words.

    Right for tokenizers that ignore case and white space, mark the ends of
    words, and part letters from signs.  Each distinct word is tokenised once.
    """

    def __init__(self, file: str):
        # A task has one core, so the tokenizer's own threads only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, np.bool_)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        #: Sorted word hashes, and where each word's ids lie in the pool.
        self.known, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, and for each word where its ids start and how many they are.

        Words of letters alone are handed over many at a time, which is much
        faster; each has one word end.  Where the ends don't match the words,
        and for all other words, each word is tokenised by itself.
        """
        plain = np.fromiter(map(str.isalpha, texts), np.bool_, len(texts))
        found: list[np.ndarray] = []
        sizes, order, alone = [], [], [np.flatnonzero(~plain)]
        lines = np.split(np.flatnonzero(plain), range(LINE_WORDS, int(plain.sum()), LINE_WORDS))
        for line, ids in zip(lines, self._ids([" ".join([texts[i] for i in line.tolist()]) for line in lines])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(line):
                found.append(ids)
                sizes.append(np.diff(ends, prepend=0))
                order.append(line)
            else:
                alone.append(line)
        order += alone
        single = self._ids([texts[i] for i in np.concatenate(alone).tolist()])
        sizes = np.concatenate([*sizes, np.array([len(ids) for ids in single], np.int64)])
        starts = np.zeros(len(texts), np.int64)
        counts = np.zeros(len(texts), np.int32)
        place = np.concatenate(order)
        starts[place], counts[place] = np.cumsum(sizes) - sizes, sizes
        return np.concatenate([*found, *single]), starts, counts

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the count of each text's ids."""
        words = _tokenizer_words(column)
        unique, where, inverse = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.forget()
        index = np.searchsorted(self.known, unique)
        missing = np.ones(len(unique), np.bool_)
        inside = index < len(self.known)
        missing[inside] = self.known[index[inside]] != unique[inside]
        new = np.flatnonzero(missing)
        if len(new):
            raw = words.data.tobytes()
            at = where[new]
            ids, starts, sizes = self._tokenise([raw[a:b].decode("utf-8") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
            starts += len(self.pool)
            self.pool = np.concatenate([self.pool, ids])
            place = index[new]
            self.known, self.starts, self.sizes = (
                np.insert(old, place, more) for old, more in ((self.known, unique[new]), (self.starts, starts), (self.sizes, sizes))
            )
            # Each word moves up by the new ones before it.
            index += np.cumsum(missing) - missing
        each = index[inverse]
        sizes = self.sizes[each]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.pool[np.repeat(self.starts[each] - ends[:-1], sizes) + np.arange(ends[-1])]
        return flat, np.diff(ends[words.first])


@lru_cache(maxsize=1)
def _word_tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that they share its words."""
    return WordTokenizer(file)


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", ids: bool = True) -> DataFrame:
    """Tokenise every document, add the end id, and cut it into full sequences and a rest.

    ``tokenizer`` is the path of a word-wise tokenizer file.  With ``ids`` the
    pieces carry their token ids as little-endian unsigned 32-bit numbers.  A
    null or empty text is the end id alone.
    """

    def cut(batches):
        coder = None
        for batch in text_slices(batches, "text", SLICE_BYTES):
            coder = coder or _word_tokenizer(tokenizer)
            flat, sizes = coder.encode(batch.column(1))
            raw, begin, rows = flat.astype("<u4").tobytes(), 0, []
            for doc, size in zip(batch.column(0).to_pylist(), sizes.tolist()):
                whole = raw[4 * begin : 4 * (begin + size)] + END_OF_DOCUMENT.to_bytes(4, "little")
                begin += size
                for at in range(0, size + 1, CAPACITY):
                    part = whole[4 * at : 4 * (at + CAPACITY)]
                    rows.append((doc, at, len(part) // 4, zlib.crc32(part), size + 1, part))
            columns = [pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows)) if ids or i < 5]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(columns)])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(cut, PIECE + ", ids binary" * ids)


def _closest_fill(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Lengths, and how many of each, that fill a sequence closest to its capacity.

    The longest piece left is always placed.
    """
    lengths = sorted(counts, reverse=True)
    first = lengths[0]
    reach, steps, room = 1 << first, [], capacity
    mask = (1 << (capacity + 1)) - 1
    for length in lengths:
        free = counts[length] - (length == first)
        before = reach
        for _ in range(min(free, (room - first) // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            reach = grown
        steps.append((length, before))
        if reach >> room & 1:
            break
    fill, left = {first: 1}, reach.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            fill[length] = fill.get(length, 0) + 1
    return fill


def plan_fills(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Fills and how often each is used, until every piece has its place."""
    left = {n: c for n, c in counts.items() if c > 0}
    plan = []
    while left:
        fill = _closest_fill(left, capacity)
        times = min(left[n] // k for n, k in fill.items())
        plan.append((fill, times))
        for n, k in fill.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    Takes rows with ``doc_id``, ``start`` and ``length`` (1 to ``capacity``);
    they are read several times, so pass a stored table.  The plan depends on
    the lengths' counts alone, at most ``capacity`` numbers.
    """
    keyed = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_SLICES)))
    slices = keyed.groupBy("length", "slice").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in slices.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, used, sequences = [], dict.fromkeys(counts, 0), 0
    for fill, times in plan_fills(counts, capacity):
        offset = 0
        for length, k in fill.items():
            places.append((length, used[length], used[length] + k * times, k, sequences, offset))
            used[length] += k * times
            offset += length * k
        sequences += times
    ahead = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = slices.select("length", "slice", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    nth = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start"))
    ranked = keyed.withColumn("nth", nth).join(ahead, ["length", "slice"]).withColumn("rank", F.col("ahead") + F.col("nth") - 1)
    spark = pieces.sparkSession
    table = spark.createDataFrame(places, "size long, low long, high long, k long, base long, at long")
    placed = ranked.join(F.broadcast(table), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    turn = F.col("rank") - F.col("low")
    return placed.select(
        *pieces.columns,
        (F.col("base") + F.floor(turn / F.col("k"))).cast("long").alias("sequence_id"),
        (F.col("at") + turn % F.col("k") * F.col("length")).cast("long").alias("offset"),
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The path of a public tokenizer file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_pieces(durable(token_pieces(docs, tokenizer_file(), ids=False)))
