"""Mixing of sources to target weights, by budgets that run down a tree of groups.

The tree's levels are columns, say domain, language and source.  Every node
shares its token budget among its children by weight.  A child that can't use
its share (its documents, repeated ``max_epochs`` times, hold fewer tokens)
leaves the rest to its siblings; only what no sibling can use is left to the
branches above.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.lineage import durable
from tripfare.operators.joins import lookup_side

#: Slices in which a group's documents are ranked; each is sorted on its own.
RANK_SLICES = 4096


def _weight(levels: Sequence[str], weights: Mapping[tuple, float]) -> Column:
    """The weight of a node by its path of values; 1 where none is given."""
    out = F.lit(1.0)
    for path, value in weights.items():
        if len(path) == len(levels):
            hit = F.lit(True)
            for name, part in zip(levels, path):
                hit = hit & F.col(name).eqNullSafe(F.lit(part))
            out = F.when(hit, F.lit(float(value))).otherwise(out)
    return out


def _joined(rows: DataFrame, groups: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Add what ``groups`` says about each row's group; null levels match."""
    named = groups.withColumnsRenamed({c: f"{c} of group" for c in on})
    match = [rows[c].eqNullSafe(named[f"{c} of group"]) for c in on]
    return rows.join(named, match, how).drop(*[f"{c} of group" for c in on])


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[tuple, float], max_epochs: int = 1
) -> DataFrame:
    """Add ``budget`` (tokens to take) to rows with the levels and ``tokens``.

    ``weights`` maps paths such as ``("web",)`` or ``("web", "en")`` to relative
    weights among siblings; nodes not named weigh 1, weight 0 takes nothing.
    """
    # A leaf below a node of weight 0 gets nothing, so no node above counts on it.
    used = F.least(F.lit(1.0), *[_weight(levels[:depth], weights) for depth in range(1, len(levels) + 1)]) > 0
    tree = leaves.withColumn("cap", F.when(used, F.col("tokens").cast("double") * max_epochs).otherwise(0.0))
    tree = tree.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        node = tree.groupBy(*path).agg(F.sum("cap").alias("cap"), F.first("budget").alias("up"))
        node = node.withColumn("w", _weight(path, weights)).withColumn("cap", F.when(F.col("w") > 0, F.col("cap")).otherwise(0.0))
        # Siblings fill up in order of room per weight; the full ones come first.
        order = Window.partitionBy(*above or [F.lit(0)]).orderBy(F.when(F.col("w") > 0, F.col("cap") / F.col("w")).otherwise(0.0), *path)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        node = node.withColumn("before", F.coalesce(F.sum("cap").over(before), F.lit(0.0))).withColumn("rest", F.sum("w").over(onward))
        node = node.withColumn("full", (F.col("w") == 0) | ((F.col("up") - F.col("before")) * F.col("w") >= F.col("cap") * F.col("rest")))
        whole = Window.partitionBy(*above or [F.lit(0)])
        left = F.col("up") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(whole)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("w"))).over(whole)
        share = F.when(F.col("full"), F.col("cap")).otherwise(F.greatest(F.lit(0.0), left) * F.col("w") / open_weight)
        node = node.select(*[F.col(c).alias(f"{c} up") for c in path], share.alias("budget"))
        match = F.lit(True)
        for c in path:
            match = match & F.col(c).eqNullSafe(F.col(f"{c} up"))
        tree = tree.drop("budget").join(node, match).drop(*[f"{c} up" for c in path])
    return tree.drop("cap")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    tokens: Column,
    weights: Mapping[tuple, float] | None = None,
    share: float = 0.8,
    max_epochs: int = 1,
    seed: int = 11,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Select documents so that the tokens of each group come close to its budget.

    ``levels`` names the tree's levels, top first, and how each is computed;
    ``share`` is the whole budget as a part of all tokens.  A leaf takes all its
    documents for each full epoch in its budget, then, in an order seeded anew
    for the last epoch, the documents up to the budget (the one that crosses it
    is taken).  Column ``epochs`` says how often a document is used; unused
    ones are absent.  All other columns pass through (``epochs`` is replaced).
    Null levels form groups of their own; documents of no tokens are kept once,
    as they cost nothing.  Rows of one group that share an id are used alike.
    """
    docs, clash = docs.drop("epochs"), "mix " + "".join(docs.columns)
    groups = [f"l{i}" for i in range(len(levels))]
    # A document's place in its group's order; slices of it are summed first.
    place = F.xxhash64(F.lit(seed), F.col(doc_id))
    size = F.coalesce(tokens.cast("long"), F.lit(0))
    names = [level.cast("string").alias(g) for g, level in zip(groups, levels.values())]
    key = docs.select(*names, size.alias("t"), F.struct(place.alias("o"), F.col(doc_id).alias("id")).alias("place"))
    key = key.withColumn("slice", F.pmod("place.o", F.lit(RANK_SLICES)))
    slices = durable(key.groupBy(*groups, "slice").agg(F.sum("t").alias("tokens")))
    sums = slices.groupBy(*groups).agg(F.sum("tokens").alias("tokens"))
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(sums, groups, total * share, weights or {}, max_epochs)
    # Full epochs, and the tokens to take in the last one.
    budgets = budgets.withColumn("full", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1))
    budgets = budgets.withColumn("part", F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("tokens"))).drop("tokens", "budget")
    ahead = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = _joined(slices.withColumn("ahead", F.coalesce(F.sum("tokens").over(ahead), F.lit(0))), budgets, groups)
    room = F.col("part") - F.col("ahead")
    edge = (room > 0) & (room < F.col("tokens"))
    plan = slices.groupBy(*groups, "full").agg(
        F.coalesce(F.min(F.when(room < F.greatest("tokens", F.lit(1)), F.col("slice"))), F.lit(RANK_SLICES)).alias("until"),
        F.min(F.when(edge, F.struct("slice", room.alias("room")))).alias("edge"),
    )
    plan = durable(plan)
    # Only the slice in which a budget ends is ranked document by document; its last taken place ends the epoch.
    inside = _joined(key, lookup_side(plan.where("edge is not null")), groups).where("slice = edge.slice")
    running = Window.partitionBy(*groups).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    taken = inside.withColumn("before", F.coalesce(F.sum("t").over(running), F.lit(0))).where("before < edge.room")
    plan = durable(_joined(plan, taken.groupBy(*groups).agg(F.max("place").alias("cut")), groups, "left"))

    # One row for each group decides, so texts are not shuffled.
    rows = docs.select(F.struct("*").alias(clash), *names, F.struct(place.alias("o"), F.col(doc_id).alias("id")).alias("place"))
    found = _joined(rows.withColumn("slice", F.pmod("place.o", F.lit(RANK_SLICES))), lookup_side(plan), groups)
    last = F.when(F.col("slice") == F.col("edge.slice"), F.col("place") <= F.col("cut")).otherwise(F.col("slice") < F.col("until"))
    found = found.withColumn("epochs", (F.col("full") + last.cast("int")).cast("int")).where("epochs > 0")
    return found.select(F.col(f"`{clash}`.*"), "epochs")


def approximate_tokens(text: str = "text") -> Column:
    """Tokens of a text at four UTF-8 bytes each, the usual rate for planning a mixture."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def document_levels() -> dict[str, Column]:
    """The tree of the document mixture: long or short form, language, source."""
    form = F.when(F.octet_length("text") >= 4000, "long").otherwise("short")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


#: Both forms count alike; English has twice the weight of any other language.
DOCUMENT_WEIGHTS = {("long", "en"): 2.0, ("short", "en"): 2.0}


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """Documents chosen to the target weights, and how often each is used.

    Scarce groups may repeat up to four times.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs, document_levels(), approximate_tokens(), DOCUMENT_WEIGHTS, share=0.8, max_epochs=4)
