"""Questions about very many hashes, asked by blocks of documents and answered by shards.

Statistics over all n-grams of a corpus would need a shuffled row for each of
them.  Instead a block of documents packs its distinct hashes into one message
for each shard of the hash range; the shard sees the messages of all blocks and
returns one packed answer to each.  A hash that is frequent in the corpus occurs
once in a block's message, so it is no hot spot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a block, and n-grams of a shard, at which memory stays small (about).
BLOCK_BYTES = 8 << 20
SHARD_KEYS = 3_000_000
MESSAGE = "shard long, block long, kind int, keys binary, counts binary"


def text_size(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shard_bits(text_bytes: int) -> int:
    """Leading hash bits that number the shards, for about six bytes a word."""
    return max(1, int(np.ceil(np.log2(max(text_bytes, 1) / 6 / SHARD_KEYS + 1))))


def pack(array: np.ndarray) -> bytes:
    return len(array).to_bytes(8, "little") + array.itemsize.to_bytes(1, "little") + pa.compress(array.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind=np.uint32) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), data[8]
    raw = pa.decompress(data[9:], size * width, "zstd", asbytes=True) if size else b""
    return np.frombuffer(raw, f"u{width}").astype(kind)


def smallest(array: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as the largest needs."""
    return array.astype(np.min_scalar_type(int(array.max()) if len(array) else 0))


def shorten(keys: np.ndarray, bits: int) -> bytes:
    """The 48 bits of each hash that follow its shard's number; enough for statistics."""
    return np.ascontiguousarray((keys << np.uint64(bits)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def lengthen(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8")[:, 0]


def messages(block: int, kind: int, keys: np.ndarray, counts: np.ndarray | None, bits: int, short: bool = False) -> list[tuple]:
    """Cut sorted distinct hashes into one message for each shard that has any."""
    shard = keys >> np.uint64(64 - bits)
    edges = np.flatnonzero(np.diff(shard, prepend=shard[:1] + np.uint64(1), append=shard[-1:] + np.uint64(1)))
    return [
        (int(shard[a]), block, kind, shorten(keys[a:b], bits) if short else keys[a:b].tobytes(), None if counts is None else pack(smallest(counts[a:b])))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())
    ]


def message_table(rows: list[tuple]) -> pa.Table:
    kinds = {"shard": pa.int64(), "block": pa.int64(), "kind": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
    return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(kinds.items())})


def answers(table: pa.Table, kind: int) -> np.ndarray:
    """All answers of one kind to a block, in the order of its sorted hashes."""
    rows = [(s, a) for s, k, a in zip(*(table.column(c).to_pylist() for c in ("shard", "kind", "counts"))) if k == kind]
    return np.concatenate([unpack(a, np.int64) for _, a in sorted(rows)] or [np.zeros(0, np.int64)])


def ask(docs: DataFrame, send: Callable, reply: Callable, finish: Callable, schema: str) -> DataFrame:
    """Run ``send`` on each block, ``reply`` on each shard, ``finish`` on each block with its answers.

    ``docs`` has a column ``block``.  Both steps over blocks use the same
    shuffle of the documents.
    """
    asked = docs.groupBy("block").applyInArrow(send, MESSAGE)
    answered = asked.groupBy("shard").applyInArrow(reply, MESSAGE)
    return docs.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(finish, schema)
