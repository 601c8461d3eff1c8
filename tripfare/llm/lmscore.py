"""Scores of texts under a word bigram model with deleted interpolation.

The probability of a word after another mixes three estimates: the maximum
likelihood of the pair, that of the word alone, and an even share for every
word.  How much each counts depends on how often the first word was seen;
expectation-maximisation learns these weights from all training pairs, each
taken out of the counts it is predicted from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.llm import exchange
from tripfare.llm.lineage import durable
from tripfare.llm.words import mix, split_words, text_slices, word_hashes

#: The token at the end of every text, which is also what stands before its first word.
END = np.uint64(0x5EED0FE2D0FE2D01)
WORDS, PAIRS = 0, 1
#: Contexts are grouped by the power of two of their frequency.
BUCKETS = 48
#: Estimates are binned by eighths of a power of two while the weights are learned.
BINS_PER_OCTAVE, OCTAVES = 8, 48


@dataclass
class Interpolation:
    """Training tokens, distinct training tokens, and the weights by context bucket."""

    tokens: int
    vocabulary: int
    weights: np.ndarray


def _bucket(frequency: np.ndarray) -> np.ndarray:
    """0 for a context not seen, else one more than the power of two below it."""
    return np.minimum(np.frexp(frequency.astype(float))[1], BUCKETS - 1)


def _estimates(word: np.ndarray, pair: np.ndarray, context: np.ndarray, tokens: int, vocabulary: int) -> np.ndarray:
    return np.stack([pair / np.maximum(context, 1), word / max(tokens, 1), np.full(len(word), 1 / (vocabulary + 1))], 1)


def learn_weights(bucket: np.ndarray, estimates: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights by bucket that maximise the likelihood of the counted events."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    # A pinch of every estimate keeps a word that training lacks from having no probability.
    pinch = np.array([0.0, 0.5, 0.5])
    for _ in range(rounds):
        part = weights[bucket] * estimates
        part *= (counts / np.maximum(part.sum(1), 1e-300))[:, None]
        sums = np.stack([np.bincount(bucket, part[:, i], BUCKETS) for i in range(3)], 1) + pinch
        weights = sums / sums.sum(1, keepdims=True)
    weights[0] = [0, weights[0, 1] / (1 - weights[0, 0] + 1e-12), 1 - weights[0, 1] / (1 - weights[0, 0] + 1e-12)]
    return weights


def _counted_tokens(docs: DataFrame, size: int) -> DataFrame:
    """For each document the training counts of its tokens and of its pairs, packed.

    One more row, with ``totals`` only, has the number of training tokens and of
    distinct ones for each shard.
    """
    bits = exchange.shard_bits(2 * size)

    def tokens(table: pa.Table):
        hashes, owners, texts = [], [], 0
        for part in text_slices(table.combine_chunks().to_batches(), "text"):
            words = split_words(part.column(part.schema.get_field_index("text")), lower=True)
            own = np.concatenate([words.owner(), np.arange(part.num_rows)])
            order = np.argsort(own, kind="stable")  # the end comes after the text's words
            hashes.append(np.concatenate([word_hashes(words), np.full(part.num_rows, END)])[order])
            owners.append(own[order] + texts)
            texts += part.num_rows
        word, owner = np.concatenate(hashes), np.concatenate(owners)
        pair = mix(np.concatenate([[END], word[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + word)
        return word, pair, owner

    def send(table: pa.Table) -> pa.Table:
        word, pair, owner = tokens(table)
        train = ~table.column("held_out").to_numpy()
        block, rows = table.column("block")[0].as_py(), []
        for kind, hashes in ((WORDS, word), (PAIRS, pair)):
            keys, index = np.unique(hashes, return_inverse=True)
            rows += exchange.messages(block, kind, keys, np.bincount(index, train[owner], len(keys)).astype(np.int64), bits, kind == PAIRS)
        return exchange.message_table(rows)

    def reply(table: pa.Table) -> pa.Table:
        rows, kinds = [], table.column("kind").to_numpy()
        shard = table.column("shard")[0].as_py()
        for kind in (WORDS, PAIRS):
            part = table.filter(pa.array(kinds == kind))
            if not part.num_rows:
                continue
            keys = [exchange.lengthen(k.as_py()) if kind == PAIRS else np.frombuffer(k.as_py(), np.uint64) for k in part.column("keys")]
            counts = np.concatenate([exchange.unpack(c.as_py(), np.int64) for c in part.column("counts")])
            distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(index, counts, len(distinct)).astype(np.int64)
            for block, found in zip(part.column("block").to_pylist(), np.split(total[index], np.cumsum([len(k) for k in keys])[:-1])):
                rows.append((shard, block, kind, None, exchange.pack(exchange.smallest(found))))
            if kind == WORDS:
                rows.append((shard, -1, kind, None, exchange.pack(np.array([total.sum(), (total > 0).sum()], np.uint64))))
        return exchange.message_table(rows)

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            sums = exchange.answers(told, WORDS).reshape(-1, 2).sum(0)
            rows = [(None, None, None, None, exchange.pack(sums.astype(np.uint64)))]
        else:
            word, pair, owner = tokens(table)
            ends, packed = np.cumsum(np.bincount(owner, minlength=table.num_rows))[:-1], []
            for kind, hashes in ((WORDS, word), (PAIRS, pair)):
                _, index = np.unique(hashes, return_inverse=True)
                packed.append([exchange.pack(exchange.smallest(c)) for c in np.split(exchange.answers(told, kind)[index], ends)])
            rows = list(zip(table.column("doc_id").to_pylist(), table.column("held_out").to_pylist(), *packed, [None] * table.num_rows))
        kinds = {"doc_id": pa.int64(), "held_out": pa.bool_(), "words": pa.binary(), "pairs": pa.binary(), "totals": pa.binary()}
        return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(kinds.items())})

    return exchange.ask(docs, send, reply, finish, "doc_id long, held_out boolean, words binary, pairs binary, totals binary")


def _contexts(words: np.ndarray, ends: int) -> np.ndarray:
    """How often each token's predecessor was seen; ahead of a text stands the end token."""
    return np.concatenate([[ends], words[:-1]])


def _learn(counted: DataFrame, tokens: int, vocabulary: int) -> np.ndarray:
    """The mixture weights from all training tokens, by way of a table of bounded size."""
    grid = BINS_PER_OCTAVE * OCTAVES

    def bins(batches):
        total: dict[int, int] = {}
        for batch in batches:
            for w, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                word, pair = exchange.unpack(w, np.int64) - 1, exchange.unpack(p, np.int64) - 1
                context = _contexts(word, word[-1])
                e = _estimates(word, pair, context, tokens - 1, vocabulary)
                place = _bucket(context)
                for i in (0, 1):  # bin 0 stands for no probability
                    steps = np.floor(np.log2(np.maximum(e[:, i], 1e-300)) * -BINS_PER_OCTAVE) + 1
                    place = place * grid + np.where(e[:, i] > 0, np.clip(steps, 1, grid - 1), 0).astype(np.int64)
                for key, n in zip(*(x.tolist() for x in np.unique(place, return_counts=True))):
                    total[key] = total.get(key, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array(total.values(), pa.int64())], ["bin", "n"])

    table = counted.where("not held_out").select("words", "pairs").mapInArrow(bins, "bin long, n long")
    table = table.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    place, counts = table.column("bin").to_numpy(), table.column("n").to_numpy()
    if not len(place):
        return np.tile([0.0, 0.5, 0.5], (BUCKETS, 1))
    value = lambda b: np.where(b > 0, 2.0 ** (-(b - 0.5) / BINS_PER_OCTAVE), 0.0)
    estimates = np.stack([value(place // grid % grid), value(place % grid), np.full(len(place), 1 / (vocabulary + 1))], 1)
    return learn_weights(place // grid**2, estimates, counts)


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (by
    add-one word frequencies) and ``score`` (by the interpolated model).  A-Z
    are lower-cased; a null text is an empty one.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = exchange.text_size(docs)
    blocks = F.lit(max(1, -(-size // exchange.BLOCK_BYTES)))
    counted = durable(_counted_tokens(docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), blocks)), size))
    head = counted.where("totals is not null").select("totals").first()
    tokens, vocabulary = exchange.unpack(head[0], np.int64).tolist() if head else (0, 0)
    documents = counted.where("totals is null").drop("totals")
    shared = docs.sparkSession.sparkContext.broadcast(Interpolation(tokens, vocabulary, _learn(documents, tokens, vocabulary)))

    def score(batches):
        model = shared.value
        for batch in batches:
            rows = []
            for w, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                word, pair = exchange.unpack(w, np.int64), exchange.unpack(p, np.int64)
                context = _contexts(word, word[-1])
                base = np.log10((word + 1) / (model.tokens + model.vocabulary + 1)).sum()
                mixed = (model.weights[_bucket(context)] * _estimates(word, pair, context, model.tokens, model.vocabulary)).sum(1)
                rows.append((len(word), int((word > 0).sum()), model.tokens, float(base), float(np.log10(mixed).sum())))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns, kinds)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return documents.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def scored_documents(spark, sf_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a seventh of them is held out from the model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
