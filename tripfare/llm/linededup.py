"""Removal of passages whose lines already occurred, by overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per window: document, index of its first line, and a 96-bit hash."""
    lines = F.split(F.col(text), "\n", -1)
    places = F.when(F.size("lines") >= WINDOW_LINES, F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES))

    def hashed(at: Column) -> Column:
        # Single lines are picked, since a slice would copy all lines for each window.
        window = F.array(*[F.col("lines")[at + i] for i in range(WINDOW_LINES)])
        blank = F.trim(F.array_join(window, "")) == ""
        return F.when(~blank, F.struct(at.alias("line"), F.xxhash64(window).alias("h"), F.hash(window).alias("g")))

    return (
        docs.select(F.col(doc_id).alias("doc"), lines.alias("lines"))
        .select("doc", F.explode(F.transform(places, hashed)).alias("w"))
        .where("w is not null")
        .select("doc", "w.line", "w.h", "w.g")
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line that lies in a later occurrence of a three-line window.

    Lines end at a line feed and are compared as they are.  The first occurrence
    of a window is the one in the smallest document id, then at the smallest
    line; it stays.  All later ones lose the lines they cover, and overlapping
    windows are merged into one removed stretch.  Windows of blank lines only
    don't count, and texts under three lines or null stay as they are.

    Returns all columns with the shortened text, plus ``n_lines`` and
    ``n_removed`` (columns of these names are replaced).  Document ids must be
    unique; rows without one stay unchanged.
    """
    docs = docs.drop("n_lines", "n_removed")
    windows = _windows(docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()), doc_id, text)
    repeated = (
        windows.groupBy("h", "g")
        .agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = windows.join(repeated, ["h", "g"]).where(F.struct("doc", "line") > F.col("first"))
    covered = later.groupBy("doc").agg(F.collect_list("line").alias("starts"))
    mark = "covered " + "".join(docs.columns)  # clashes with no column
    joined = docs.join(covered.select(F.col("doc").alias(f"{mark} id"), F.col("starts").alias(mark)), F.col(doc_id) == F.col(f"{mark} id"), "left")
    lines = F.split(F.col(text), "\n", -1)
    gone = F.flatten(F.transform(mark, lambda i: F.sequence(i, i + (WINDOW_LINES - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    cut = F.col(mark).isNotNull()
    # A generator computes both arrays once; picking the kept lines then takes one step for each.
    parts = F.inline(F.array(F.struct(F.when(cut, lines).alias(f"{mark} lines"), F.when(cut, kept).alias(f"{mark} kept"))))
    found = joined.select(*[F.col(f"`{c}`") for c in docs.columns], parts)
    lines, kept = F.col(f"{mark} lines"), F.col(f"{mark} kept")
    shortened = F.when(kept.isNull(), F.col(text)).otherwise(F.array_join(F.transform(kept, lambda i: lines[i]), "\n"))
    feeds = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit("")))
    return found.select(
        *[shortened.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col(text).isNull(), 0).otherwise(feeds + 1).alias("n_lines"),
        F.when(kept.isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("n_removed"),
    )


def documents_without_repeated_lines(spark, sf_dir: str) -> DataFrame:
    """All documents with the lines removed that an earlier passage already holds."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
