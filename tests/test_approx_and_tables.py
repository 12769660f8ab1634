"""Bounded-memory estimates against exact answers; stored-table jobs and their safety rules."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_folders import data
from dimflow.plans import postings
from dimflow.sources.tables import BatchTable, CurrentStateTable, guard_overwrite, overwrite_partitions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, scale):
    p = postings.postings(spark, data(scale))
    n = p.count()
    exact = {r.account_id: r["count"] for r in p.groupBy("account_id").count().collect()}
    got = {r.account_id: r.est_rows for r in postings.hot_keys_approx(spark, data(scale)).collect()}
    for key, rows in exact.items():
        if rows >= 0.05 * n:
            assert key in got
        if rows < 0.04 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_data_values_within_the_rank_bound(spark, scale):
    lag = (F.unix_micros("loaded_at") - F.unix_micros("posted_at")) / F.lit(1_000_000.0)
    rows = postings.postings(spark, data(scale)).select("source_system", lag.alias("lag")).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source_system, []).append(r.lag)
    for r in postings.arrival_lag_percentiles(spark, data(scale)).collect():
        lags = sorted(by_source[r.source_system])
        n = len(lags)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n


def test_guard_refuses_without_touching_files_and_allows_safe_replacements(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(root, "t")
    # made-up partitioned table: four days of ten rows
    base = spark.range(40).select((F.col("id") % 4).alias("day"), F.col("id"))
    base.write.partitionBy("day").parquet(target)

    def files():
        return sorted((d, n, os.path.getmtime(os.path.join(d, n))) for d, _, ns in os.walk(target) for n in ns)

    before = files()
    shrink = guard_overwrite(spark, base.filter("day = 1 AND id < 13"), target, "day").first()
    assert (shrink.allowed, shrink.reason, shrink.partitions_replaced) == (False, "shrinks_partition", 1)
    wide = guard_overwrite(spark, base.filter("day < 3"), target, "day").first()
    assert (wide.allowed, wide.reason) == (False, "too_many_partitions")
    flat = os.path.join(root, "flat")
    base.write.parquet(flat)
    assert guard_overwrite(spark, base, flat, None).first().reason == "unpartitioned"
    assert files() == before
    ok = guard_overwrite(spark, base.filter("day = 2").union(spark.range(5).select(F.lit(9).alias("day"), "id")),
                         target, "day").first()
    assert ok.allowed and ok.reason == "ok"
    counts = {r.day: r["count"] for r in spark.read.parquet(target).groupBy("day").count().collect()}
    assert counts == {0: 10, 1: 10, 2: 10, 3: 10, 9: 5}


def test_current_state_merge_is_idempotent_and_order_free(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up versions: key 1 gets versions 1..3 in shuffled batches
    a = spark.createDataFrame([(1, 2, "b"), (2, 1, "x")], "k long, v int, s string")
    b = spark.createDataFrame([(1, 3, "c"), (1, 1, "a")], "k long, v int, s string")
    state = CurrentStateTable(spark, os.path.join(root, "s"), "k", "v", F.col("s"))
    state.merge(b, "one")
    state.merge(a, "two")
    state.merge(a, "three")
    assert state.merge(a, "two") is False
    assert sorted((r.k, r.v, r.s) for r in state.read().collect()) == [(1, 3, "c"), (2, 1, "x")]


def files_of(df):
    return {r[0] for r in df.select("_metadata.file_path").distinct().collect()}


def test_merge_moves_keys_and_leaves_other_partitions_alone(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "s")
    schema = "k long, v int, day string"
    state = CurrentStateTable(spark, root, "k", "v", F.col("day"))
    state.merge(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, None)], schema), "one")
    before = files_of(spark.read.parquet(f"{root}/state_part=b"))
    state.merge(spark.createDataFrame([(1, 2, "c"), (3, 1, None)], schema), "two")  # key 1 moves, day a is left empty
    assert sorted(tuple(r) for r in state.read().collect()) == [(1, 2, "c"), (2, 1, "b"), (3, 1, None)]
    assert files_of(spark.read.parquet(f"{root}/state_part=b")) == before
    assert not os.path.exists(f"{root}/state_part=a")


def test_stopped_merge_is_finished_by_the_next_read(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "s")
    schema = "k long, v int, day string"
    state = CurrentStateTable(spark, root, "k", "v", F.col("day"))
    state.merge(spark.createDataFrame([(k, 1, f"d{k}") for k in range(4)], schema), "one")
    rename, moved = type(state.fs).rename, []

    def stop_at_third(fs, source, target):
        if len(moved) == 3:
            raise OSError("stopped by the test")
        moved.append(target)
        rename(fs, source, target)

    monkeypatch.setattr(type(state.fs), "rename", stop_at_third)
    with pytest.raises(OSError, match="stopped"):
        state.merge(spark.createDataFrame([(k, 2, f"d{k}") for k in range(4)], schema), "two")
    monkeypatch.undo()
    again = CurrentStateTable(spark, root, "k", "v", F.col("day"))
    assert sorted(tuple(r) for r in again.read().collect()) == [(k, 2, f"d{k}") for k in range(4)]
    assert again.log.committed() == {"one", "two"}


def test_overwrite_partitions_keeps_other_partitions(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    spark.range(20).select((F.col("id") % 2).alias("d"), "id").write.partitionBy("d").parquet(target)
    overwrite_partitions(spark.range(3).select(F.lit(1).cast("long").alias("d"), "id"), target, ["d"])
    counts = {r.d: r["count"] for r in spark.read.parquet(target).groupBy("d").count().collect()}
    assert counts == {0: 10, 1: 3}


def test_join_task_balance_counts_every_matched_posting(spark):
    rows = {r.strategy: r for r in postings.join_task_balance(spark, data("sf0.01"), tasks=50).collect()}
    matched = postings.join_accounts_sized(spark, data("sf0.01")).count()
    assert rows["plain"].rows == rows["salted"].rows == matched
    assert rows["salted"].max_task_rows <= rows["plain"].max_task_rows * 1.5


def test_materialize_persists_or_stages(spark):
    from dimflow.sources.tables import materialize
    df = spark.range(10)
    with materialize(df) as kept:
        assert kept.is_cached and kept.count() == 10
    assert not df.is_cached
    staged = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "m")
    with materialize(df, staged) as copy:
        assert copy.count() == 10 and os.path.exists(staged)


def test_batches_share_files_and_are_committed_one_by_one(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    rows = spark.range(120).select("id", F.concat(F.lit("b"), F.lpad((F.col("id") % 40).cast("string"), 2, "0")).alias("b"))
    order = [f"b{i:02d}" for i in range(40)]
    table = BatchTable(spark, root, "b")
    rename = type(table.fs).rename

    def stop_after_third(fs, source, target):
        if target.endswith("_committed-4"):
            raise OSError("stopped by the test")
        rename(fs, source, target)

    monkeypatch.setattr(type(table.fs), "rename", stop_after_third)
    with pytest.raises(OSError, match="stopped"):
        table.append(rows, order)
    monkeypatch.undo()
    again = BatchTable(spark, root, "b")
    assert again.committed() == {"b00", "b01", "b02"}
    assert {r.b for r in again.read(rows.schema).collect()} == {"b00", "b01", "b02"}
    again.append(rows, order)
    assert sorted(tuple(r) for r in again.read(rows.schema).collect()) == sorted(tuple(r) for r in rows.collect())
    assert len(files_of(again.read(rows.schema))) < 40
