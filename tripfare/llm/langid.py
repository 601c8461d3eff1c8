"""Language identification with a small byte convolutional network.

A text is read as UTF-8 bytes in windows of fixed length.  Filters of several
widths slide over each window; their largest response in the window feeds a
softmax over the languages.  The log-odds of a text are the mean over all its
windows, weighted by length, so the whole text counts however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.words import text_bytes, text_slices

WINDOW = 192
WIDTHS = (2, 4)
FILTERS = 16
#: Different texts per language that training reads at most.
SAMPLE_PER_LANGUAGE = 600
#: Windows taken from one training document at most.
WINDOWS_PER_DOCUMENT = 4
#: Languages that one network can tell apart.
MAX_LANGUAGES = 500
UNDETERMINED = "und"


@dataclass
class ByteConvNet:
    """Filter tables by width (position, byte, filter), the dense layer and its bias."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    shift: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def paired(self) -> dict[int, list[np.ndarray]]:
        """The filters as responses to byte pairs: half the look-ups, the same sums."""
        return {
            w: [(t[k][:, None, :] + t[k + 1][None, :, :]).reshape(65536, -1) for k in range(0, w, 2)]
            for w, t in self.filters.items()
        }


def _windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded; with them their text and length."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[owner] + nth * WINDOW
    lengths = np.minimum(bounds[owner + 1] - starts, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    out = padded[starts[:, None] + np.arange(WINDOW)]
    out[np.arange(WINDOW) >= lengths[:, None]] = 0
    return out, owner, lengths


def train(texts: list[str], labels: list[str], steps: int = 400, seed: int = 7) -> ByteConvNet:
    """Fit the network on labelled texts by Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, bounds = text_bytes(pa.array(texts, pa.large_string()))
    x, owner, lengths = _windows(data, bounds)
    order = rng.permutation(len(x))
    rank = np.zeros(len(x), int)  # of a window among those of its text, in random order
    seen: dict[int, int] = {}
    for i in order:
        rank[i] = seen.get(owner[i], 0)
        seen[owner[i]] = rank[i] + 1
    keep = (rank < WINDOWS_PER_DOCUMENT) & ((lengths >= 24) | (rank == 0))
    x, y = x[keep], np.searchsorted(languages, np.asarray(labels, object)[owner[keep]].astype(str))
    k = len(languages)
    p = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    p |= {"shift": np.zeros(FILTERS * len(WIDTHS), np.float32), "bias": np.zeros(k, np.float32)}
    p["dense"] = rng.normal(0, 0.2, (FILTERS * len(WIDTHS), k)).astype(np.float32)
    first, second = ({n: np.zeros_like(v) for n, v in p.items()} for _ in range(2))
    by_language = [np.flatnonzero(y == c) for c in range(k)]
    present = [c for c in range(k) if len(by_language[c])]
    for step in range(1, steps + 1 if len(present) > 1 else 1):
        pick = np.array([rng.choice(by_language[c]) for c in rng.choice(present, 96)])
        xb, yb = x[pick], y[pick]
        peaks, best = [], {}
        for w in WIDTHS:
            span = WINDOW - w + 1
            r = sum(p[w][j][xb[:, j : j + span]] for j in range(w))
            best[w] = r.argmax(1)
            peaks.append(np.take_along_axis(r, best[w][:, None, :], 1)[:, 0])
        z = np.concatenate(peaks, 1) + p["shift"]
        h = np.maximum(z, 0)
        logits = h @ p["dense"] + p["bias"]
        e = np.exp(logits - logits.max(1, keepdims=True))
        d = e / e.sum(1, keepdims=True)
        d[np.arange(len(yb)), yb] -= 1
        d /= len(yb)
        g = {"dense": h.T @ d, "bias": d.sum(0)}
        dz = (d @ p["dense"].T) * (z > 0)
        g["shift"] = dz.sum(0)
        for i, w in enumerate(WIDTHS):
            g[w] = np.zeros_like(p[w])
            part = dz[:, i * FILTERS : (i + 1) * FILTERS]
            for j in range(w):
                np.add.at(g[w][j], (xb[np.arange(len(xb))[:, None], best[w] + j], np.arange(FILTERS)[None]), part)
        for n in p:
            first[n] += 0.1 * (g[n] - first[n])
            second[n] += 0.01 * (g[n] ** 2 - second[n])
            p[n] -= 0.02 * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-7)
    return ByteConvNet(languages, {w: p[w] for w in WIDTHS}, p["shift"], p["dense"], p["bias"])


def log_odds(net: ByteConvNet, column: pa.Array, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
    """Mean log-odds over all windows of each text; zeros for an empty text."""
    data, bounds = text_bytes(column)
    sizes = np.diff(bounds)
    total = np.zeros((len(sizes), len(net.languages)))
    x, owner, lengths = _windows(data, bounds)
    for begin in range(0, len(x), 128):
        part = x[begin : begin + 128]
        pairs = part[:, :-1].astype(np.uint16) * 256 + part[:, 1:]
        peaks = []
        for w in WIDTHS:
            span = WINDOW - w + 1
            r = tables[w][0].take(pairs[:, :span], 0)
            for j in range(1, w // 2):
                r += tables[w][j].take(pairs[:, 2 * j : 2 * j + span], 0)
            peaks.append(r.max(1))
        logits = np.maximum(np.concatenate(peaks, 1) + net.shift, 0) @ net.dense + net.bias
        np.add.at(total, owner[begin : begin + 128], logits * lengths[begin : begin + 128, None])
    return total / np.maximum(sizes, 1)[:, None]


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ByteConvNet | None:
    """Train on a bounded sample of the rows that have a text and a language.

    The sample holds up to ``SAMPLE_PER_LANGUAGE`` different texts of each language,
    those with the smallest hashes, so a language of mostly copied texts is learned
    like any other; None if nothing is labelled.  More than ``MAX_LANGUAGES``
    languages are an error.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null").withColumn("h", F.xxhash64("t"))
    counts = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.approx_count_distinct("h").alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} languages; is {lang} a language column?")
    if not counts:
        return None
    # Only hashes in the lowest part, about twice the sample, are ranked.
    part = F.create_map(*[F.lit(x) for l, n in counts.items() for x in (l, 2 * SAMPLE_PER_LANGUAGE / max(n, 1))])
    low = rows.select("l", "h").where(F.pmod("h", F.lit(1 << 30)) < part[F.col("l")] * (1 << 30)).distinct()
    nth = F.row_number().over(Window.partitionBy("l").orderBy(F.pmod("h", F.lit(1 << 30)), "h"))
    chosen = low.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_PER_LANGUAGE).select("l", "h")
    span = WINDOW * 4 * WINDOWS_PER_DOCUMENT
    begin = (F.pmod("h", F.greatest(F.length("t") - span, F.lit(1))) + 1).cast("int")
    found = rows.join(F.broadcast(chosen), ["l", "h"]).select("l", "h", F.col("t").substr(begin, F.lit(span)).alias("t"))
    sample = sorted(map(tuple, found.groupBy("l", "h").agg(F.min("t").alias("t")).select("t", "l").collect()))
    return train([t for t, _ in sample], [l for _, l in sample])


def identify_languages(
    docs: DataFrame, net: ByteConvNet | None, text: str = "text", keep: list[str | Column] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every document.

    Null texts, texts without a letter and all texts under a missing model get
    ``und`` with score 0.  Only the text decides; other columns, of any name,
    pass through (columns named as the two results are replaced).
    """
    docs = docs.drop("lang_pred", "score") if keep is None else docs.select(*keep, text)
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(net)
    names = docs.columns if keep is None else [c for c in docs.columns if c != text]
    readable = "readable " + "".join(names)  # clashes with no column
    source = docs.withColumn(readable, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def predict(batches):
        model = shared.value
        tables, languages = model.paired(), np.asarray([*model.languages, UNDETERMINED], object)
        for batch in text_slices(batches, text):
            odds = log_odds(model, batch.column(batch.schema.get_field_index(text)), tables)
            e = np.exp(odds - odds.max(1, keepdims=True))
            best = e.argmax(1)
            score = e[np.arange(len(e)), best] / e.sum(1)
            fine = batch.column(batch.schema.get_field_index(readable)).to_numpy(zero_copy_only=False)
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            label = pa.array(languages[np.where(fine, best, len(model.languages))], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, label, pa.array(np.where(fine, score, 0.0))], [*names, "lang_pred", "score"]
            )

    schema = docs.select(*[F.col(f"`{n}`") for n in names], F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return source.mapInArrow(predict, schema)


def held_out_languages(spark, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs, net, keep=["doc_id", held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")
