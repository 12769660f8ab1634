"""Steps that must not take memory or shuffles beyond what their rows need."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from dimflow.operators.dedup import latest_of_few_repeated
from dimflow.plans import layers, postings
from dimflow.sources.tables import BatchTable, CurrentStateTable


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_ranks_postings_only_once_dealt_by_id(spark):
    rows = spark.createDataFrame([], "posting_id bigint, account_id bigint, posted_at timestamp, value_date date, "
                                 "amount decimal(18,2), currency string, dr_cr string, status string, source_seq int, "
                                 "channel string, branch_code string, narrative string, source_system string, "
                                 "batch_id string, loaded_at timestamp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.write.parquet(f"{root}/postings")
    stored = spark.read.parquet(f"{root}/postings")
    below_ranking = plan_of(layers.checked_postings(stored, stored)).partition("WindowGroupLimit")[2]
    assert "REPARTITION_BY_COL" in below_ranking and "Partial" not in below_ranking


def test_only_rows_of_repeated_keys_are_dealt_and_ranked(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (2, 2, "c"), (3, 1, "d"), (3, 1, "d"), (None, 1, "e"), (None, 2, "f"),
                           (4, None, "g"), (4, 1, "h"), (5, None, "i")], "id int, version int, note string").write.parquet(f"{root}/rows")
    with latest_of_few_repeated(spark.read.parquet(f"{root}/rows"), "id", "version") as latest:
        single = plan_of(latest).partition("Window")[0].partition("LeftAnti")[2].partition("InMemoryTableScan")[0]
        assert "FileScan" in single and "hashpartitioning" not in single
        assert sorted(map(tuple, latest.collect()), key=repr) == sorted(
            [(1, 1, "a"), (2, 2, "c"), (3, 1, "d"), (None, 2, "f"), (4, 1, "h"), (5, None, "i")], key=repr)


def test_batches_of_a_load_can_share_one_commit(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = spark.createDataFrame([(k, f"b{k}") for k in range(5)], "id int, b string")
    table = BatchTable(spark, root, "b", one_by_one=False)
    renamed, rename = [], type(table.fs).rename
    monkeypatch.setattr(type(table.fs), "rename", lambda fs, source, target: renamed.append(target) or rename(fs, source, target))
    for order in (["b0", "b1"], [f"b{k}" for k in range(5)], [f"b{k}" for k in range(5)]):
        table.append(rows.filter(F.col("b").isin(order)), order)
        assert table.committed() == set(order)
    assert sorted(map(tuple, table.read(rows.schema).collect())) == sorted(map(tuple, rows.collect()))
    assert len(renamed) == 4  # for each of two loads, its files and its batches


def test_first_merge_works_out_its_rows_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = CurrentStateTable(spark, f"{root}/state", "id", "version", F.col("day"))
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "id int, version int, day string")
    collected, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda self: collected.append(self) or collect(self))
    assert state.merge(rows, "first") and not state.merge(rows, "first")
    assert not collected
    assert sorted(state.changed_by("first")) == ["b", "c"]
    assert sorted(map(tuple, state.read().collect())) == [(1, 2, "b"), (2, 1, "c")]


def test_merge_does_not_rank_stored_rows(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "id int, version int, day string, note string"
    state = CurrentStateTable(spark, f"{root}/state", "id", "version", F.col("day"))
    state.merge(spark.createDataFrame([(1, 2, "a", "old"), (2, 2, "a", "old"), (3, 2, "a", "old"), (4, 1, "b", "old"),
                                       (None, 1, "b", "old"), (5, None, "b", "old"), (6, 1, "b", "old")], schema), "first")
    written, replace = [], CurrentStateTable.replace
    monkeypatch.setattr(CurrentStateTable, "replace", lambda self, rows, *more: written.append(
        plan_of(rows)) or replace(self, rows, *more))
    state.merge(spark.createDataFrame([(1, 1, "c", "new"), (2, 2, "a", "new"), (3, 3, "c", "new"), (None, 2, "a", "new"),
                                       (5, 1, "b", "new"), (6, None, "c", "new"), (7, None, "c", "new")], schema), "second")
    assert sorted(map(tuple, state.read().collect()), key=repr) == sorted([
        (1, 2, "a", "old"), (2, 2, "a", "new"), (3, 3, "c", "new"), (4, 1, "b", "old"), (None, 2, "a", "new"),
        (5, 1, "b", "new"), (6, 1, "b", "old"), (7, None, "c", "new")], key=repr)
    assert "Window" not in written[0].partition("InMemoryRelation")[0]


def test_duplicate_report_counts_versions_of_repeated_ids_only(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 1, "x"), (2, 1, "x"), (2, 1, "x"), (3, 1, "x"), (3, 2, "y"), (3, 2, "y")],
                          "posting_id bigint, source_seq int, batch_id string").write.parquet(f"{root}/postings.parquet")
    report = postings.duplicate_report(spark, root)
    plan = plan_of(report)
    assert 0 <= plan.find("Expand") < plan.find("Window"), "ids landed once must go before distinct values are counted"
    assert sorted(map(tuple, report.collect())) == [(2, 2, 1, 1, 1, 1), (3, 3, 2, 1, 2, 2)]
