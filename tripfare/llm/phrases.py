"""Collocations: phrases of a few words that occur together more than apart.

Every phrase of a block of documents gets a Rabin-Karp fingerprint from prefix
polynomials over its words.  Blocks send their distinct fingerprints with counts
to shards, which answer which of them are frequent in the whole corpus; the
answer keeps the order of the question, so it points back to an occurrence in
the block.  Phrases of three words or more are asked about only where all their
pairs of words are frequent.  Only frequent phrases are then written out as text,
after their occurrences were compared with it, and counted anew by that text.  A fingerprint
shared by two phrases therefore costs a little time but changes no count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm import exchange
from tripfare.llm.lineage import durable
from tripfare.llm.words import LOWER, Words, mix, split_words, word_hashes

UNKNOWN_LANGUAGE = "und"
#: Base of the polynomials, and its inverse modulo 2**64.
BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(BASE, -1, 2**64)
_SALT = np.uint64(0x9E3779B97F4A7C15)
#: Lower case, and a line feed for each sign that ends a piece of text.
_PIECES = LOWER.copy()
_PIECES[list(b".,;:!?")] = ord("\n")
#: Parts in which the many phrases that hold one frequent word look up its count.
WORD_SALTS = 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def fingerprints(codes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp fingerprint of ``size`` numbers in a row from each position on."""
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(BASE, len(codes))[:-1], out=prefix[1:])
    found = prefix[size:] - prefix[:-size]
    found *= _powers(_INVERSE, len(found))[: len(found)]
    return mix(found + np.uint64(size))


def _in_parts(words: Words, step: int = 1 << 16):
    """The words in a row, some at a time, as what is done to each letter takes much memory."""
    for i in range(0, len(words.starts), step):
        starts, ends = words.starts[i : i + step], words.ends[i : i + step]
        yield i, Words(words.data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0], words.first)


def _same_bytes(words: Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word ``a[i]`` is spelled like word ``b[i]``."""
    sizes = words.ends - words.starts
    same = sizes[a] == sizes[b]
    i, j = words.starts[a[same]], words.starts[b[same]]
    n = sizes[a[same]]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    differ = words.data[np.repeat(i, n) + within] != words.data[np.repeat(j, n) + within]
    wrong = np.zeros(len(n), np.bool_)
    wrong[np.repeat(np.arange(len(n)), n)[differ]] = True
    same[np.flatnonzero(same)[wrong]] = False
    return same


class _Block:
    """The words of a block of documents, their pieces and languages."""

    def __init__(self, table: pa.Table):
        self.words = words = split_words(table.column("text"), mapping=_PIECES)
        breaks = np.concatenate([[0], np.cumsum((words.data >= 10) & (words.data <= 13))])
        owner = words.owner()
        self.piece = breaks[words.starts] + owner
        langs = table.column("lang").combine_chunks().dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False)[owner]
        self.codes = np.concatenate([np.zeros(0, np.uint64), *[word_hashes(part) for _, part in _in_parts(words)]])
        # Each word by its first occurrence; equal hashes are compared letter by letter.
        _, first, each = np.unique(self.codes, return_index=True, return_inverse=True)
        self.word = first[each]
        if not all(_same_bytes(words, np.arange(i, i + len(part.starts)), self.word[i : i + len(part.starts)]).all() for i, part in _in_parts(words)):
            seen: dict[bytes, int] = {}
            raw = words.data.tobytes()
            self.word = np.array([seen.setdefault(raw[a:b], i) for i, (a, b) in enumerate(zip(words.starts.tolist(), words.ends.tolist()))])

    def phrases(self, size: int, precision: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a phrase of ``size`` words lies in one piece, and its fingerprint within its language."""
        codes = np.array([_hash_of(x) for x in self.langs.to_pylist()], np.uint64)
        at = np.flatnonzero(self.piece[size - 1 :] == self.piece[: len(self.piece) - size + 1])
        prints = mix(fingerprints(self.codes, size)[at] + codes[self.lang[at]] * _SALT)
        return at, prints & np.uint64(2**64 - 2 ** (64 - precision))

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        raw = pa.py_buffer(self.words.data.tobytes())
        parts = []
        for k in range(size):
            used, each = np.unique(self.word[at + k], return_inverse=True)
            begin, n = self.words.starts[used], (self.words.ends - self.words.starts)[used]
            letters = np.frombuffer(raw, np.uint8)[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())]
            offsets = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
            column = pa.LargeStringArray.from_buffers(len(used), pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters.tobytes()))
            parts.append(column.take(pa.array(each)))
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _hash_of(text: str) -> int:
    """A 64-bit number for a language's name, the same in every process."""
    return int(word_hashes(Words(np.frombuffer(text.encode() + b" ", np.uint8), np.array([0]), np.array([len(text.encode())]), np.array([0, 1])))[0])


def _frequent_pairs(block: _Block, told: pa.Table, precision: int) -> np.ndarray:
    """Whether a frequent pair of words starts at each word."""
    at, prints = block.phrases(2, precision)
    _, each = np.unique(prints, return_inverse=True)
    pairs = np.zeros(len(block.word), np.bool_)
    pairs[at] = (exchange.answers(told, 2) > 0)[each] if len(each) else False
    return pairs


def _asked(block: _Block, size: int, precision: int, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The phrases that may be frequent: longer ones only where all their pairs of words are."""
    at, prints = block.phrases(size, precision)
    if size > 2:
        likely = np.logical_and.reduce([pairs[at + k] for k in range(size - 1)])
        at, prints = at[likely], prints[likely]
    return at, prints


def phrase_counts(docs: DataFrame, longest: int, least: int, precision: int = 64) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of up to ``longest`` words that occur ``least`` times in their language.

    ``docs`` has ``text``, ``lang`` (neither null) and ``block``.  A row of size 0 has
    a language's number of words.  ``precision`` is the number of fingerprint bits in
    use; with fewer, more phrases share one, and the counts stay the same.
    """
    bits = exchange.shard_bits(2 * exchange.text_size(docs))

    def questions(table: pa.Table, block: _Block, sizes, pairs: np.ndarray | None) -> pa.Table:
        rows = []
        for size in sizes:
            keys, counts = np.unique(_asked(block, size, precision, pairs)[1], return_counts=True)
            if len(keys):
                rows += exchange.messages(table.column("block")[0].as_py(), size, keys, counts, bits, short=True)
        return exchange.message_table(rows)

    def send(table: pa.Table) -> pa.Table:
        return questions(table, _Block(table), (1, 2), None)

    def send_long(table: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(table)
        return questions(table, block, range(3, longest + 1), _frequent_pairs(block, told, precision))

    def reply(table: pa.Table) -> pa.Table:
        rows, kinds, shard = [], table.column("kind").to_numpy(), table.column("shard")[0].as_py()
        for size in range(1, longest + 1):
            part = table.filter(pa.array(kinds == size))
            if not part.num_rows:
                continue
            keys = [exchange.lengthen(k.as_py()) for k in part.column("keys")]
            counts = np.concatenate([exchange.unpack(c.as_py(), np.int64) for c in part.column("counts")])
            _, each = np.unique(np.concatenate(keys), return_inverse=True)
            often = (np.bincount(each, counts) >= least)[each].astype(np.uint8)
            for block, found in zip(part.column("block").to_pylist(), np.split(often, np.cumsum([len(k) for k in keys])[:-1])):
                rows.append((shard, block, size, None, exchange.pack(found)))
        return exchange.message_table(rows)

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(table)
        words = np.bincount(block.lang, minlength=len(block.langs))
        out = [pa.table([block.langs.cast(pa.string()), pa.nulls(len(words), pa.string()), pa.array(np.zeros(len(words), np.int32)), pa.array(words)], names)]
        pairs = _frequent_pairs(block, told, precision)
        for size in range(1, longest + 1):
            at, prints = _asked(block, size, precision, pairs)
            _, first, each = np.unique(prints, return_index=True, return_inverse=True)
            often = (exchange.answers(told, size) > 0)[each] if len(each) else np.zeros(0, np.bool_)
            here, shown = at[often], at[first[each[often]]]
            # An occurrence counts for the phrase shown only if it has the same words and language.
            same = block.lang[here] == block.lang[shown]
            for k in range(size):
                same &= block.word[here + k] == block.word[shown + k]
            shown = np.where(same, shown, here)
            at, counts = np.unique(shown, return_counts=True)
            langs = block.langs.cast(pa.string()).take(pa.array(block.lang[at]))
            out.append(pa.table([langs, block.texts(at, size), pa.array(np.full(len(at), size, np.int32)), pa.array(counts)], names))
        return pa.concat_tables(out)

    names = ["lang", "phrase", "size", "n"]
    answered = docs.groupBy("block").applyInArrow(send, exchange.MESSAGE).groupBy("shard").applyInArrow(reply, exchange.MESSAGE)
    asked = docs.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(send_long, exchange.MESSAGE)
    answered = answered.union(asked.groupBy("shard").applyInArrow(reply, exchange.MESSAGE))
    counted = docs.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(finish, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A-Z count as a-z.  Signs ``.,;:!?`` and line ends cut texts into pieces, spaces
    and tabs these into words; a phrase lies in one piece.  A phrase of 2 to
    ``longest`` words that occurs ``a >= least`` times is scored by its weakest cut
    into two parts, which occur ``l`` and ``r`` times: two million times ``a / (l + r)``,
    rounded down; of equally weak cuts the first counts.  A phrase within a longer one that has
    at least four fifths of its occurrences is left out.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's words) and ``score``; ties go to the greater ``a``, then the smaller
    phrase.  Null and empty texts have no words, and repeated rows count as often
    as they occur.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    blocks = F.lit(max(1, -(-exchange.text_size(docs) // exchange.BLOCK_BYTES)))
    docs = docs.select("text", "lang", F.pmod(F.xxhash64("doc_id", "text"), blocks).alias("block"))
    counts = durable(phrase_counts(docs, longest, least))
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    frequent = counts.where("size > 0")
    found = frequent.where("size > 1").withColumnRenamed("n", "a")

    words = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _part(words, i, n)),
        )
    )
    inside = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    found = found.join(inside, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a")

    # One word stands in very many phrases, so its count is looked up in several places.
    salt = F.when(F.locate(" ", F.col("part")) == 0, F.pmod(F.xxhash64("phrase"), F.lit(WORD_SALTS))).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(F.col("size") == 1, WORD_SALTS - 1).otherwise(0))
    lookup = frequent.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"), F.explode(salts).alias("salt"))
    cuts = found.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    for name, part in (("l", _part(words, 1, F.col("k"))), ("r", _part(words, F.col("k") + 1, F.col("size") - F.col("k")))):
        cuts = cuts.withColumn("part", part).withColumn("salt", salt.cast("int"))
        cuts = cuts.join(lookup, ["lang", "part", "salt"]).drop("part", "salt").withColumnRenamed("times", name)
    cuts = cuts.withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20, 0)) as decimal(38, 0)) div (l + r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), F.col("cut.score").alias("score")
    )


def common_phrases(spark, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of all documents."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
