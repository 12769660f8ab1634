"""A training corpus from raw documents, in five stages.

Toxic documents go, repeated runs of lines are cut out, one document of each
group of near-duplicates stays, sources are mixed to their weights, and the
mix is encoded. Each stage works on all that the one before kept, and an empty
table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import bpe, line_dedup, mixing, simhash, toxicity
from dimflow.llm.common import stored, table

TOXIC_SCORE = 0.7


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """Documents with the columns a stage uses; the others wait in one column, where no operator's columns replace them."""
    return docs.select(*used, F.struct(F.lit(1).alias("_"), *[c for c in docs.columns if c not in used]).alias("_aside"))


def whole(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, after :func:`aside`."""
    waiting = docs.schema["_aside"].dataType.names
    return docs.select(*[F.col(f"_aside.`{c}`") if c in waiting else F.col(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; null and empty texts stay, repeated rows stay or go together."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return whole(toxicity.score(aside(docs, "doc_id", "text"), model).filter(F.col("score") < TOXIC_SCORE), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier run; ``n_chars`` follows, documents left empty go.

    Null texts stay, and so do those that were empty before.
    """
    left = whole(line_dedup.drop_repeated_lines(aside(docs, "doc_id", "text")).filter("n_removed = 0 or text <> ''"), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked; null and empty texts are one such group."""
    return whole(simhash.keep_one(aside(docs, "doc_id", "text"), shingle=4, radius=4), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources, in which documents stand as often as they are taken; texts without words add nothing to it."""
    mixed = mixing.mix(aside(docs, "doc_id", "text", "source"), weight=mixing.text_quality(F.col("text")))
    return whole(mixing.repeat(mixed), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mix, packed as little-endian unsigned 32-bit integers; none for null and empty texts."""
    return bpe.encode(docs, bpe.read_ranks()).select("doc_id", "source", "n_tokens", "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
