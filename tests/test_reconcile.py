"""Reconciliation by digests equals the join of all rows, and leaves equal buckets out of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimflow.operators import quality

ARGS = (["k"], ["a", "b"], "m")


def tables(spark):
    rows = [(k if k % 97 else None, f"a{k}" if k % 5 else None, k % 7, k / 2) for k in range(3000)]
    source = spark.createDataFrame(rows, "k long, a string, b long, m double")
    moved = F.when(F.col("k") == 11, None).otherwise(F.col("a"))
    target = (source.filter("k is null or k not in (5, 700)").withColumn("a", moved)
              .withColumn("b", F.when(F.col("k") == 12, 100).otherwise(F.col("b")))
              .unionByName(spark.createDataFrame([(9999, "new", 1, 1.0)], source.schema)))
    return source, target


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_the_join_of_all_rows(spark):
    source, target = tables(spark)
    for left, right in ((source, target), (target, source), (source, source), (source, target.limit(0)), (source.limit(0),) * 2):
        whole = quality.reconcile(left, right, *ARGS)
        for buckets in (1, 50, 1 << 16):
            found = quality.reconcile_by_digest(left, right, *ARGS, buckets=buckets)
            assert rows_of(found.differences) == rows_of(whole.differences)
            assert rows_of(found.totals) == rows_of(whole.totals)


def test_equal_buckets_are_not_joined(spark, monkeypatch):
    source, target = tables(spark)
    joined = []
    monkeypatch.setattr(quality, "reconcile", lambda s, t, *args: joined.append((s.count(), t.count())) or quality.Reconciliation(s, t))
    quality.reconcile_by_digest(source.dropna(subset=["k"]), target.dropna(subset=["k"]), *ARGS, buckets=1000)
    assert max(joined[0]) < 40  # five keys differ, in buckets of three rows
