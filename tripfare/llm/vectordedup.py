"""Near-duplicate vectors: spherical k-means cells, and cosine products within them.

Each vector is compared within the cell of its nearest centre.  A vector also
visits every other cell that may hold a link of it: two vectors linked at a
given cosine are so close that, if they lie in different cells, both lie near
the plane between the two centres.  So no link is lost at a cell's border.

Vectors are packed into blocks once, ordered by cell.  Tasks read pairs of
stored blocks, so the vectors are not copied for each comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.llm.components import component_ids
from tripfare.llm.lineage import durable
from tripfare.llm.vectors import matrix, usable
from tripfare.operators.joins import lookup_side

#: Vectors that fit the centres, and centres, at most; both bound what is broadcast.
SAMPLE = 20_000
MAX_CELLS = 1024
CELL_ROWS = 4096
#: Rows of a block on average, and rows that are compared with a cell at once.
TILE_ROWS = 8192
PART_ROWS = 1024
#: Tasks that pack blocks at most; parts of the blocks on either side of the comparison.
MAX_PARTS = 2048
MAX_SIDES = 64
#: Columns of a packed block, each the bytes of an array.
PACKED = ("rep", "copies", "cell", "x")


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Unit centres that maximise the summed cosine to the unit rows of ``x``."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        home = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        size = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def cells_to_visit(x: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and for all cells whether a link may lie there."""
    near = x @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    return home, near[np.arange(len(x)), home][:, None] - near <= reach * apart + 1e-9


def _joined(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Groups after each ``left`` node was joined with its ``right`` one; the smallest node names a group."""
    while (group[left] != group[right]).any():
        low, new = np.minimum(group[left], group[right]), np.arange(len(group))
        np.minimum.at(new, group[left], low)
        np.minimum.at(new, group[right], low)
        group = new[group]
    return group


def _links(x, copies, cell, y, others, other_cell, centres, cosine):
    """Links between the rows of two blocks, or within one if ``y`` is ``x``.

    Returns for all nodes, the rows of ``x`` and then those of ``y``, how many
    vectors each is linked with, and a node of its group.
    """
    within = y is x
    shift = 0 if within else len(x)
    links, group = np.zeros(shift + len(y), np.int64), np.arange(shift + len(y))
    visits = cells_to_visit(x, centres, cosine)[1]
    for c in np.unique(other_cell):
        down, across = np.flatnonzero(other_cell == c), np.flatnonzero(visits[:, c])
        for at in range(0, len(across), PART_ROWS):
            rows = across[at : at + PART_ROWS]
            near = x[rows] @ y[down].T >= cosine
            if within:
                near &= rows[:, None] != down
            else:
                links[shift + down] += copies[rows] @ near
            links[rows] += near @ others[down]
            # Every row that is near another group joins one of them, until none is.
            while len(left := np.flatnonzero((apart := near & (group[rows][:, None] != group[shift + down])).any(1))):
                group = _joined(group, rows[left], shift + down[apart[left].argmax(1)])
    return links, group


def link_vectors(
    vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the
    smallest id reachable by links) and ``kept`` (the vector is that smallest
    one).  Equal vectors are compared once and counted as often as they occur.
    Vectors without a label, null, zero or not finite link with nothing, nor do
    vectors of different lengths.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    rows = rows.withColumn("code", F.xxhash64("label", "v"))
    good = rows.where(F.col("label").isNotNull() & usable("v"))
    distinct = durable(good.groupBy("label", "v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.min("code").alias("code")))
    spark, n = vectors.sparkSession, distinct.count()
    results, links = [], []
    for d in [r[0] for r in distinct.select(F.size("v")).distinct().collect()]:
        same = distinct.where(F.size("v") == d).drop("code")
        share = min(1.0, SAMPLE / max(n, 1))
        sample = same.where(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < share * (1 << 30)).select("rep", "v").limit(2 * SAMPLE).toArrow()
        sample = sample if sample.num_rows else same.select("rep", "v").limit(1).toArrow()
        x = unit(matrix(sample.sort_by("rep").column("v")))
        shared = spark.sparkContext.broadcast(spherical_kmeans(x, max(1, min(MAX_CELLS, n // CELL_ROWS))))

        def assign(batches, shared=shared):
            for batch in batches:
                if batch.num_rows:
                    home = (unit(matrix(batch.column("v"))) @ shared.value.T).argmax(1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32))], [*batch.schema.names, "cell"])

        placed = same.mapInArrow(assign, same.select("*", F.lit(0).alias("cell")).schema)
        # A label's cells follow each other in its blocks; a large cell fills several.
        sizes = placed.groupBy("label", "cell").agg(F.count("*").alias("size"))
        sizes = sizes.withColumn("end", F.sum("size").over(Window.partitionBy("label").orderBy("cell")))
        sizes = durable(sizes.withColumn("blocks", F.ceil(F.sum("size").over(Window.partitionBy("label")) / TILE_ROWS)))
        place = F.col("end") - 1 - F.pmod(F.xxhash64("rep"), "size")
        placed = placed.join(lookup_side(sizes), ["label", "cell"]).withColumn("block", F.floor(place / TILE_ROWS))
        number = np.float32 if same.schema["v"].dataType.elementType == T.FloatType() else np.float64

        def pack(table: pa.Table) -> pa.Table:
            kept = [table.column(c).to_numpy() for c in ("rep", "copies", "cell")] + [matrix(table.column("v")).astype(number)]
            one = table.select(["label", "block", "blocks"]).slice(0, 1)
            for name, x in zip(PACKED, kept):
                one = one.append_column(name, pa.array([x.tobytes()]))
            return one

        held = sizes.groupBy("label").agg(F.first("blocks").alias("blocks"))
        total, several = held.agg(F.sum("blocks"), F.sum(F.when(F.col("blocks") > 1, F.col("blocks")))).first()
        label_type = same.schema["label"].dataType.simpleString()
        packed = placed.repartition(max(1, min(total, MAX_PARTS)), "label", "block").groupBy("label", "block")
        blocks = durable(packed.applyInArrow(pack, f"label {label_type}, block long, blocks long, " + ", ".join(f"{c} binary" for c in PACKED)))

        def compare(batches, shared=shared, number=number, d=d):
            def read(row, side):
                rep, copies, cell = (np.frombuffer(row[f"{side}_{c}"], t) for c, t in zip(PACKED, (np.int64, np.int64, np.int32)))
                return rep, copies, cell, unit(np.frombuffer(row[f"{side}_x"], number).reshape(-1, d).astype(np.float64))

            for batch in batches:
                for at in range(batch.num_rows):
                    row = batch.slice(at, 1).to_pylist()[0]
                    rep, copies, cell, x = read(row, "a")
                    other, others, other_cell, y = read(row, "b") if row["b_x"] else (rep[:0], copies, cell, x)
                    links, group = _links(x, copies, cell, y, others, other_cell, shared.value, cosine)
                    nodes, linked = np.concatenate([rep, other]), np.flatnonzero(links)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[group[linked]])], ["rep", "links", "other"])

        one = [F.col(c).alias(f"a_{c}") for c in PACKED]
        found = durable(blocks.select(*one, *[F.lit(None).cast("binary").alias(f"b_{c}") for c in PACKED]).mapInArrow(compare, "rep long, links long, other long"))
        if several:
            # Tasks read two parts of the stored blocks each; nothing is shuffled.
            large = blocks.where("blocks > 1").coalesce(min(several, max(MAX_SIDES, several // 4)))
            left = large.select("label", "block", *one)
            right = large.select(F.col("label").alias("b_label"), F.col("block").alias("b_block"), *[F.col(c).alias(f"b_{c}") for c in PACKED])
            pairs = left.join(right.hint("shuffle_replicate_nl"), (F.col("label") == F.col("b_label")) & (F.col("block") < F.col("b_block")))
            pairs = pairs.select(*[f"{side}_{c}" for side in "ab" for c in PACKED])
            found = found.union(durable(pairs.mapInArrow(compare, "rep long, links long, other long")))
        results.append(found.groupBy("rep").agg(F.sum("links").alias("links")))
        links.append(found.select("rep", "other"))
    if not results:
        return rows.selectExpr("vec_id", "0L as n_links", "vec_id as component_id", "true as kept")
    counts, pairs = results[0], links[0]
    for more, other in zip(results[1:], links[1:]):
        counts, pairs = counts.union(more), pairs.union(other)
    known = distinct.join(counts, "rep", "left").join(component_ids(pairs, "rep", "other").withColumnRenamed("node", "rep"), "rep", "left")
    # Codes that all differ name the vectors as well as their components do, and are much smaller.
    key = ["code"] if distinct.agg(F.count_distinct("code")).first()[0] == n else ["label", "v"]
    known = known.select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    member = good.join(known, key).select(F.col("vec_id").alias("id"), "n_links", "component_id")
    out = rows.select("vec_id").join(member, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def duplicate_embeddings(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
