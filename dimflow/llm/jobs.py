"""Corpus jobs: each applies one operator to a data folder's tables and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import (
    alignment,
    bpe,
    exact_dedup,
    imatch,
    language,
    line_dedup,
    mixing,
    negatives,
    neighbours,
    passages,
    personal_data,
    simhash,
    toxicity,
)
from dimflow.llm.common import id_remainder, stored, table

TOXIC_SCORE = 0.7


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, weight=mixing.text_quality(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks()
    encoded = bpe.decode(bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: numbers by kind as the patterns find them, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs)).select("doc_id", "spans")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["by_pattern"])
    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, personal_data.KINDS[:4]), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without runs of lines that stand in an earlier one."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text")


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and removed words of each document, and a digest of what is left."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a third of the ids is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = toxicity.train(docs, table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "evidence")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited one, whose last third comes from the next document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    terms = imatch.lexicon(docs)
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("print", imatch.fingerprint(F.col("text"), terms))
    docs = imatch.with_next(docs, ["text", "print"]).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.substring("next.text", F.lit(1), third))
    docs = docs.withColumn("edited", edited).withColumn(
        "edited_print", imatch.fingerprint(F.col("edited"), terms))
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        imatch.hex_text(F.col("print")).alias("fingerprint"),
        imatch.hex_text(F.col("edited_print")).alias("edited_fingerprint"),
        imatch.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        imatch.likeness(F.col("print"), F.col("next.print")).alias("near_next"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the ids is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual its linked tokens are in the corpus."""
    docs = alignment.align(table(spark, data_dir, "documents").select("doc_id", "text"), alignment.Vocabularies.read())
    groups = F.when(F.col("aligned.n_a") > 0, F.sha2("aligned.groups", 256)).otherwise("")
    docs = stored(docs.select("doc_id", "aligned", groups.alias("groups_sha256"))
                  .select("doc_id", "aligned.n_a", "aligned.n_b", "aligned.n_groups", "aligned.n_links",
                          "groups_sha256", "aligned.links"), "aligned")
    return alignment.weigh_links(docs, alignment.pair_counts(docs)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, on components of 1/256; every seventh label is wrong on purpose."""
    vectors = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(finite).select("vec_id", label.alias("label"), whole.alias("embedding"))
    found = negatives.mine(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
    return found.select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long"),
                        F.col("negative_score").cast("long"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with one text, apart from the case of A-Z."""
    docs = table(spark, data_dir, "documents")
    return exact_dedup.exact_duplicates(docs, exact_dedup.ascii_lower(F.col("text"))).withColumnRenamed("digest", "text_sha256")
