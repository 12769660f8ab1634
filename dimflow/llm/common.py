"""Pieces shared by the corpus operators: table access, stored intermediate tables, column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.session import new_run_dir

#: A word: a run of characters other than the space and the ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Used where several later steps read one result: it is computed once, its
    lineage ends there, and a lost executor costs only the tasks it ran.
    """
    path = new_run_dir(df.sparkSession, f"llm-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """A 64-bit key of a text, which with the document id tells rows apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of an id's decimal text modulo ``divisor``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Join condition: all these columns agree, nulls included."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def join_counted(rows: DataFrame, groups: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Inner join of stored rows with one row for each group, whose ``n`` is the number of its rows; ``n`` is dropped.

    Groups that hold more than one in ``share`` rows are fewer than ``share``
    and are broadcast. So no task gets all rows of a large group.
    """
    groups = stored(groups, "groups")
    hot = F.broadcast(groups.filter(F.col("n") > rows.count() / share))
    usual = rows.join(hot.select(key), key, "left_anti").join(groups, key)
    return rows.join(hot, key).unionByName(usual).drop("n")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, classes: int = 1000) -> DataFrame:
    """At most ``per_class`` documents (``doc_id``, ``text``, ``label``) of each label, for fitting a model.

    ``labels`` has ``doc_id`` and ``label``. The choice depends on the ids
    alone. Null ids and labels take no part; an id that repeats counts once,
    with its smallest label. Only the ``classes`` largest labels are used, so
    the sample has a fixed bound.
    """
    marked = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.min("label").alias("label")))
    largest = marked.groupBy("label").count().orderBy(F.desc("count"), "label").limit(classes).select("label")
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (marked.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= per_class)
              .drop("_place").join(F.broadcast(largest), "label", "left_semi"))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # per_class * classes ids at most
            .dropDuplicates(["doc_id"]))
