"""Removal of word passages that already occurred, by Aho-Corasick automata.

Blocks of neighbouring documents first tell shards of the hash range which windows
of 20 words they hold.  The shards answer which windows recur, and in which later
block next.  Each block then sends the text of its recurring passages to those later
blocks.  There an automaton of all passages known from earlier text is compiled, and
every document of the block streams through it.  Only words equal to an earlier
passage word by word are removed; hashes decide nothing but which text is sent.

Passages are cut into tiles of ten words.  Every window of 20 words holds a whole
tile, so the automaton meets every repeat.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm import exchange
from tripfare.llm.words import Words, gram_hashes, split_words, text_slices, word_hashes

WINDOW = 20
TILE = WINDOW // 2
#: Characters that are not surrogates, without the first one.
CHARACTERS = 0x110000 - 0x800 - 1
#: Places of one tile that are compared one by one; beyond, the windows around them are patterns themselves.
SHARED_TILE = 4
#: Blocks are cut by a sample with about one row for this part of a block's bytes.
SAMPLE_PART = 256


def _spans(texts: pa.ChunkedArray) -> list[Words]:
    return [split_words(part.column(0)) for part in text_slices(pa.table({"text": texts}).combine_chunks().to_batches(), "text")]


def _windows(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window that lies in one text, and the word it starts at."""
    grams = gram_hashes(hashes, WINDOW)
    fits = np.ones(len(grams) + WINDOW, bool)
    for joint in range(1, WINDOW):
        crossing = first[1:] - joint
        fits[crossing[crossing >= 0]] = False
    at = np.flatnonzero(fits[: len(grams)])
    return grams[at], at


def _distinct_windows(spans: list[Words], hash_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of a block's windows, the first place of each, and how often it occurs."""
    hashes = np.concatenate([word_hashes(s) for s in spans] or [np.zeros(0, np.uint64)])
    first = np.cumsum(np.concatenate([[0], *(s.counts for s in spans)])).astype(np.int64)
    grams, at = _windows(hashes, first)
    if hash_bits < 64:
        grams = grams >> np.uint64(64 - hash_bits) << np.uint64(64 - hash_bits)
    keys, index, counts = np.unique(grams, return_index=True, return_counts=True)
    return keys, at[index], counts


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and value of each stretch of one value other than 0."""
    edges = np.flatnonzero(np.diff(values, prepend=0, append=0))
    starts, ends = edges[:-1], edges[1:]
    filled = values[starts] != 0
    return starts[filled], ends[filled], values[starts[filled]]


def _letters(spans: list[Words]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers from 1, equal for equal words only, with a 0 after each text; and where each word is."""
    chars, lengths = [], []
    for words in spans:
        chars.append(_word_bytes(words))
        lengths.append(words.ends - words.starts)
    sizes = np.concatenate(lengths or [np.zeros(0, np.int64)])
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    data = np.concatenate(chars or [np.zeros(0, np.uint8)])
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    codes = column.dictionary_encode().indices.to_numpy()
    counts = np.concatenate([s.counts for s in spans] or [np.zeros(0, np.int64)])
    at = np.arange(len(codes)) + np.repeat(np.arange(len(counts)), counts)
    letters = np.zeros(len(codes) + len(counts), np.int32)
    letters[at] = codes + 1
    return letters, at


def _word_bytes(words: Words) -> np.ndarray:
    return words.data[(words.data != 32) & ((words.data < 9) | (words.data > 13))]


def _spelled(letters: np.ndarray) -> tuple[str, int]:
    """A string of the numbered words, and how many characters each word has.

    With more distinct words than characters a word has two, the second from
    characters that never stand first, so no match starts within a word.
    """
    width = 1
    if letters.max(initial=0) >= CHARACTERS:
        half = CHARACTERS // 2
        letters, width = np.stack([letters // half, letters % half + half], 1).ravel(), 2
    letters = letters.astype(np.uint32) + 1
    letters += (letters >= 0xD800) * np.uint32(0x800)
    return letters.astype("<u4").tobytes().decode("utf-32-le"), width


def covered_places(letters: np.ndarray, size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the first ``size`` places lie in a window that equals an earlier one.

    ``letters`` numbers the words, with a 0 after each text: first the texts to
    search, then passages known from earlier text.  The automaton is built from the
    stretches from ``starts`` up to ``ends``: such passages, which count as earlier
    than everything, and passages of the texts themselves.
    """
    tiles = (ends - starts) // TILE
    ordinal = np.arange(tiles.sum()) - np.repeat(np.cumsum(tiles) - tiles, tiles)
    begins = np.repeat(starts, tiles) + TILE * ordinal
    if not len(begins):
        return np.zeros(size, bool)
    text, width = _spelled(letters)
    gaps = np.concatenate([[0], np.cumsum(letters == 0)])
    places: dict[str, list[int]] = {}
    for at in begins.tolist():
        places.setdefault(text[width * at : width * (at + TILE)], []).append(at)

    # A pattern's value is the number of its group; each group has the places to compare with.
    automaton, groups, windows = ahocorasick.Automaton(ahocorasick.STORE_INTS), [], {}
    for tile, found in places.items():
        if len(found) <= SHARED_TILE:
            automaton.add_word(tile, len(groups))
            groups.append(found)
            continue
        # Of equal windows one from earlier text is kept (as a negative place), or else the first.
        for at in found:
            for begin in range(max(at - WINDOW + TILE, 0), min(at, len(letters) - WINDOW) + 1):
                if gaps[begin] == gaps[begin + WINDOW]:
                    window, place = text[width * begin : width * (begin + WINDOW)], begin - len(letters) * (begin >= size)
                    windows[window] = min(windows.get(window, place), place)
    for window, place in windows.items():
        automaton.add_word(window, len(groups))
        groups.append([place % len(letters) + WINDOW - TILE])
    automaton.make_automaton()

    hits = np.fromiter(chain.from_iterable(automaton.iter(text, 0, width * size)), np.int64).reshape(-1, 2)
    counts = np.fromiter(map(len, groups), np.int64, len(groups))
    flat = np.fromiter(chain.from_iterable(groups), np.int64)
    times = counts[hits[:, 1]]
    here = np.repeat((hits[:, 0] + 1) // width - TILE, times)
    nth = np.arange(len(here)) - np.repeat(np.cumsum(times) - times, times)
    at = flat[np.repeat((np.cumsum(counts) - counts)[hits[:, 1]], times) + nth]
    earlier = (at >= size) | (at < here)
    here, at = here[earlier], at[earlier]

    # From the tile the match goes on for ten words at most: farther windows hold another tile.
    reach = []
    for step, edge in ((-1, -1), (1, TILE)):
        length, going = np.zeros(len(here), np.int64), np.arange(len(here))
        for done in range(TILE):
            x, y = here[going] + edge + step * done, at[going] + edge + step * done
            inside = (x >= 0) & (y >= 0) & (x < size) & (y < len(letters))
            going, x, y = going[inside], x[inside], y[inside]
            going = going[(letters[x] == letters[y]) & (letters[x] != 0)]
            length[going] += 1
        reach.append(length)
    left, right = reach
    whole = left + TILE + right >= WINDOW
    change = np.bincount((here - left)[whole], minlength=size + 1) - np.bincount((here + TILE + right)[whole], minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _block_cuts(docs: DataFrame, size: int) -> np.ndarray:
    """Ids that cut the documents, in order of their ids, into blocks of about equal bytes."""
    blocks = -(-size // exchange.BLOCK_BYTES)
    if blocks < 2:
        return np.zeros(0, np.int64)
    # Each document stands in the sample in proportion to its bytes; a hash rounds up or down.
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.octet_length("text") * (SAMPLE_PART / exchange.BLOCK_BYTES) + chance).cast("int")
    sample = docs.select("doc_id", copies.alias("copies")).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")))
    return np.unique(np.array(sample.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks), np.int64))


def drop_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_text: bool = True, hash_bits: int = 64
) -> DataFrame:
    """Remove each word in a window of 20 words that also starts earlier in the corpus.

    Earlier means in a smaller document id, or further ahead in the same text.
    Windows are judged on the input, not on what is left of it.  Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the words kept,
    joined by one space, and with ``keep_text`` those words as ``text``.  Null
    texts have no words.  Ids must be unique integers.

    Windows are looked up by ``hash_bits`` bits of their hashes.  Different windows
    with one hash never remove anything, but can hide a repeat of one of them.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = exchange.text_size(docs)
    bits = exchange.shard_bits(size)
    # Blocks are ranges of ids, so an earlier block holds earlier documents only.
    shared = docs.sparkSession.sparkContext.broadcast(_block_cuts(docs, size))

    def place(batches):
        for batch in batches:
            block = np.searchsorted(shared.value, batch.column(0).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block.astype(np.int64))], ["doc_id", "text", "block"])

    def send(table: pa.Table) -> pa.Table:
        keys, _, _ = _distinct_windows(_spans(table.column("text")), hash_bits)
        return exchange.message_table(exchange.messages(table.column("block")[0].as_py(), 0, keys, None, bits) if len(keys) else [])

    def reply(table: pa.Table) -> pa.Table:
        """For each window of a block: whether an earlier block has it (0), and the next block that does, plus 1 (1)."""
        table = table.sort_by("block")
        parts = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
        shards, blocks, sizes = table.column("shard").to_pylist(), table.column("block").to_numpy(), [len(p) for p in parts]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        earlier, later = np.zeros(len(keys), np.uint8), np.zeros(len(keys), np.int64)
        earlier[order[again + 1]] = 1
        later[order[again]] = np.repeat(blocks, sizes)[order[again + 1]] + 1
        rows, begin = [], 0
        for shard, block, n in zip(shards, blocks.tolist(), sizes):
            for kind, found in enumerate((earlier, later)):
                rows.append((shard, block, kind, None, exchange.pack(exchange.smallest(found[begin : begin + n]))))
            begin += n
        return exchange.message_table(rows)

    def pass_on(table: pa.Table, told: pa.Table) -> pa.Table:
        """Recurring passages for later blocks, and for the block itself where its own ones start."""
        if not table.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "own": pa.array([], pa.binary()), "text": pa.array([], pa.string())})
        table = table.sort_by("doc_id")
        spans = _spans(table.column("text"))
        keys, where, often = _distinct_windows(spans, hash_bits)
        target = np.zeros(sum(len(s.starts) for s in spans), np.int64)
        own = np.zeros(len(target), np.uint8)
        own[where[(often > 1) & (exchange.answers(told, 0) == 0)]] = 1
        target[where] = exchange.answers(told, 1)
        blocks, owns, texts, begin = [table.column("block")[0].as_py()], [exchange.pack(own)], [None], 0
        for words in spans:
            raw = words.data.tobytes()
            starts, ends, to = _runs(target[begin : begin + len(words.starts)])
            for a, b in zip(words.starts[starts].tolist(), words.ends[ends + WINDOW - 2].tolist()):
                texts.append(raw[a:b].decode())
            blocks += (to - 1).tolist()
            owns += [None] * len(to)
            begin += len(words.starts)
        return pa.table({"block": pa.array(blocks, pa.int64()), "own": pa.array(owns, pa.binary()), "text": pa.array(texts, pa.string())})

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["text"] * keep_text
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def finish(table: pa.Table, passages: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        spans = _spans(table.column("text"))
        known = _spans(passages.column("text"))
        letters, at = _letters(spans + known)
        n = sum(len(s.starts) for s in spans)
        size = n + table.num_rows
        own = next((exchange.unpack(o, np.int8) for o in passages.column("own").to_pylist() if o is not None), np.zeros(n, np.int8))
        a, b, _ = _runs(own)
        c, d, _ = _runs((letters[size:] != 0).astype(np.int8))
        gone = covered_places(letters, size, np.concatenate([at[a], c + size]), np.concatenate([at[b - 1] + WINDOW, d + size]))[at[:n]]
        rows, begin, ids = [], 0, iter(table.column("doc_id").to_pylist())
        for words in spans:
            stays = ~gone[begin : begin + len(words.starts)]
            begin += len(stays)
            # The kept words of all texts in a row, each with a space after it.
            lengths = words.ends - words.starts
            stops = np.concatenate([[0], np.cumsum((lengths + 1) * stays)])
            left = np.full(stops[-1], 32, np.uint8)
            letter = np.ones(len(left), bool)
            letter[stops[1:][stays] - 1] = False
            left[letter] = _word_bytes(words)[np.repeat(stays, lengths)]
            count = np.concatenate([[0], np.cumsum(stays)])[words.first]
            edges, kept, raw = stops[words.first].tolist(), np.diff(count).tolist(), left.tobytes()
            for i, total in enumerate(words.counts.tolist()):
                part = raw[edges[i] : max(edges[i], edges[i + 1] - 1)]
                rows.append((next(ids), total, total - kept[i], hashlib.sha256(part).hexdigest(), part.decode() if keep_text else None))
        return pa.table({n: pa.array([r[i] for r in rows], kinds[i]) for i, n in enumerate(names)})

    placed = docs.mapInArrow(place, "doc_id long, text string, block long")
    blocks = placed.groupBy("block")
    answered = blocks.applyInArrow(send, exchange.MESSAGE).groupBy("shard").applyInArrow(reply, exchange.MESSAGE)
    passed = blocks.cogroup(answered.groupBy("block")).applyInArrow(pass_on, "block long, own binary, text string")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text
    return placed.groupBy("block").cogroup(passed.groupBy("block")).applyInArrow(finish, schema)


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep_text=False)
