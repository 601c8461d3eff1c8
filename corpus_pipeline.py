"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` reads ``documents.parquet`` from a folder and applies the
stages in order.  Each stage's output is written as Parquet below the session's
shared checkpoint folder and read again as the next one's input, so a failure
costs one stage at most.  A stage can also be applied alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.llm import langid, linededup, mixing, neardup, packing
from tripfare.llm.lineage import durable
from tripfare.operators.joins import lookup_side
from tripfare.session import fresh_dir

#: A document whose language is less sure than this is rejected.
LEAST_SURE = 0.4
#: The part of all tokens that the mixture takes.
MIXTURE_SHARE = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing languages."""
    net = langid.fit_language_model(docs)
    found = langid.identify_languages(docs, net).where((F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") >= LEAST_SURE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three lines or more that an earlier document has, and documents left empty."""
    found = linededup.drop_repeated_lines(docs)
    left = found.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    repeated = durable(neardup.near_duplicates(docs).where(~F.col("kept")).select("doc_id"))
    return docs.join(lookup_side(repeated, neardup.MAX_PICKED), "doc_id", "left_anti").select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that forms, languages and sources get their share; none repeats."""
    chosen = mixing.mix_sources(
        docs, mixing.document_levels(), mixing.approximate_tokens(), mixing.DOCUMENT_WEIGHTS, share=MIXTURE_SHARE, max_epochs=1
    )
    return chosen.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    # Token ids are heavy, so places are found without them and both are joined once.
    pieces = packing.token_pieces(docs, packing.tokenizer_file()).withColumn("piece", F.monotonically_increasing_id())
    pieces = durable(pieces)
    placed = packing.pack_pieces(pieces.drop("ids"))
    return placed.join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("mixing to target weights", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
