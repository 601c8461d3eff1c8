"""Periodic runs of words: stretches that repeat one block of words over and over.

Runs are found by string synchronising sets.  At each scale, a power of two,
hashes select positions by the words that follow them alone, so wherever the
same words stand the same positions are selected.  Two selected positions in a
row with an equal context lie one period apart and propose that period, which
the words themselves confirm.  Within stretches of a much smaller period no
position is selected; such periods were found at smaller scales, and the
smallest of all by comparing neighbouring words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.words import mix, split_words, text_slices, word_hashes

#: A run has at least this many words and repeats its block at least so often.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Periods up to this one are found by comparing words this far apart.
DIRECT = 8
_SALT = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(2**64 - 1)


def _equal_for(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` on, in direction ``step``, are equal."""
    done, size, room = 0, 32, (len(words) - max(a, b) if step > 0 else min(a, b) + 1)
    while done < room:
        n = min(size, room - done)
        x, y = (words[p + done : p + done + n] if step > 0 else words[p - done - n + 1 : p - done + 1][::-1] for p in (a, b))
        differ = np.flatnonzero(x != y)
        if len(differ):
            return done + int(differ[0])
        done, size = done + n, size * 4
    return done


def _direct_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, end, period`` of all runs of small periods, however short."""
    runs = []
    for period in range(1, min(DIRECT, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[0::2], edges[1::2] + period
        long = ends - starts >= LEAST_REPEATS * period
        runs += [(a, b, period) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    return runs


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row; as many as fit."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, _NEVER)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], onward[width - 1 : width - 1 + count])


def _proposals(at: np.ndarray, contexts: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """Selected positions, and how far the next one with the same context is, between the bounds."""
    order = np.argsort(contexts, kind="stable")
    place, context = at[order], contexts[order]
    apart = np.diff(place)
    fits = (context[1:] == context[:-1]) & (apart >= low) & (apart <= high)
    return sorted(zip(apart[fits].tolist(), place[:-1][fits].tolist()))


def periodic_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``start, end, period`` of all runs of at least three periods in a sequence of numbers.

    The sequence may hold several texts with a number between them that occurs
    nowhere else; ``longest`` is the length of the longest.  Each run cannot be
    extended, and its period is the smallest it has.
    """
    runs = _direct_runs(words)
    scale = 1
    context = mix(words)  # of the next `scale` words
    while True:
        # Periods from 1.5 to 3 times the scale need texts of three such periods.
        if 2 * longest < 9 * scale or len(words) <= 4 * scale:
            break
        double = mix(context[:-scale] * _SALT + context[scale:])
        if 3 * scale > DIRECT:
            value = context.copy()
            for a, b, period in runs:
                if LEAST_REPEATS * period <= scale <= b - a:
                    value[a : b - scale + 1] = _NEVER
            least = _least_of(value, scale + 1)
            ends = np.minimum(value[: len(least)], value[scale : scale + len(least)])
            at = np.flatnonzero((least == ends) & (least != _NEVER))
            at = at[at < len(double)]
            near = _proposals(at, double[at], -(-3 * scale // 2), 2 * scale)
            at = at[at < len(double) - scale]
            far = _proposals(at, mix(double[at] * _SALT + context[at + 2 * scale]), 2 * scale + 1, 3 * scale - 1)
            done = (0, 0)  # the last period, and up to where it is known
            for period, place in near + far:
                if period <= DIRECT or (period == done[0] and place < done[1]):
                    continue
                a = place + 1 - _equal_for(words, place, place + period, -1)
                b = place + period + _equal_for(words, place, place + period, 1)
                done = (period, b)
                if b - a >= LEAST_REPEATS * period:
                    runs.append((a, b, period))
        context, scale = double, 2 * scale
    smallest: dict[tuple[int, int], int] = {}
    for a, b, period in runs:
        smallest[a, b] = min(period, smallest.get((a, b), period))
    return sorted((a, b, period) for (a, b), period in smallest.items())


def _numbered(column: pa.Array):
    """The words of all texts as hashes, with a number of its own after each text."""
    words = split_words(column)
    joints = words.first[1:]
    marks = mix(np.arange(len(joints), dtype=np.uint64) + _SALT)
    return words, np.insert(word_hashes(words), joints, marks)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of every text, and keep one block of each.

    A run is a stretch of 24 words or more that repeats a block of words at least
    three times (the last time perhaps in part) and cannot be extended.  Returns
    ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and
    ``period`` in words, by start, then period) and ``text``: the words outside
    runs or in some run's first block only, joined by one space.  A word stays
    only if every run around it has it in its first block.  A null text has no
    words and becomes empty.  Rows are independent, so ids may repeat or be null.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches):
        for batch in text_slices(batches, "text"):
            words, sequence = _numbered(batch.column(1))
            counts = words.counts
            found: list[list[dict]] = [[] for _ in range(len(counts))]
            gone = np.zeros(len(sequence) + 1, np.int64)
            begins = words.first[:-1] + np.arange(len(counts))
            for a, b, period in periodic_runs(sequence, int(counts.max(initial=0))):
                if b - a >= LEAST_WORDS:
                    doc = int(np.searchsorted(begins, a, "right")) - 1
                    found[doc].append({"start": a - int(begins[doc]), "length": b - a, "period": period})
                    gone[a + period] += 1
                    gone[b] -= 1
            kept = np.delete(np.cumsum(gone[:-1]) == 0, words.first[1:] + np.arange(len(counts)))
            raw, texts = words.data.tobytes(), []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                stay = np.flatnonzero(kept[a:b]) + a
                texts.append(b" ".join([raw[i:j] for i, j in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            columns = [batch.column(0), pa.array(counts), pa.array(found, runs_type), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = "n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    return chosen.mapInArrow(collapse, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, {kinds}")


def run_report(docs: DataFrame) -> DataFrame:
    """Each text's number of runs, its most repetitive run, and digests of the runs and of the text kept.

    The most repetitive run has the greatest length for its period; of equal ones
    the first counts.  Without a run its four columns are null.
    """
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.try_element_at("runs", F.lit(1)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = collapse_runs(docs).withColumns({"best": best, "listed": listed})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
