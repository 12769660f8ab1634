"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Top row per key under ``order_by`` (first wins).

    Written as ``row_number() = 1`` so that Spark plans a partial
    WindowGroupLimit before the shuffle: every map task already keeps only its
    best row per key, so a hot key does not ship all its rows to one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def drop_exact_repeats(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row.

    When the data promises that rows equal in ``identity`` are identical, the
    grouping runs on those columns only, which hashes far less than the whole row.
    """
    if identity:
        return df.dropDuplicates(list(identity))
    return df.dropDuplicates()


def latest_version(postings: DataFrame, key: str = "posting_id", seq: str = "source_seq") -> DataFrame:
    """Each key's row with the highest version number (equal versions are identical rows)."""
    return latest_per_key(postings, [key], [F.col(seq).desc()])


@contextmanager
def latest_of_few_repeated(df: DataFrame, key: str = "posting_id", seq: str = "source_seq") -> Iterator[DataFrame]:
    """As :func:`latest_version`, for a table in which few keys have more than one row.

    Those keys are found first, by a count that reads the key alone. Only their
    rows are dealt by key and ranked; all other rows stay where they are.
    """
    from dimflow.operators.joins import broadcast_if_small
    from dimflow.sources.tables import materialize

    counts = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows"))
    with materialize(counts.filter("_rows > 1").select("_repeated")) as repeated:
        repeated.count()  # only then is its size known
        several, same_key = broadcast_if_small(repeated), F.col(key).eqNullSafe(F.col("_repeated"))
        yield df.join(several, same_key, "left_anti").unionByName(
            latest_version(df.join(several, same_key, "left_semi"), key, seq))
