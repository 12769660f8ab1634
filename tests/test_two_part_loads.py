"""Loads that leave closed versions alone: equal to merge loads, resumable, and cheaper."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimflow.operators.scd2 import LoadRefused, log_of_versions
from dimflow.operators.scd2_loads import MergeLoader, TwoPartLoader, extracts_by_date
from dimflow.plans import accounts
from dimflow.plans.common import ACCOUNT_DIM_COLUMNS, ACCOUNT_SPEC, extract_order
from dimflow.session import data_files, new_run_dir

DATA = f"{os.environ['TEST_DATA_DIR']}/odd"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_merge_loads_and_resumes(spark):
    rows = accounts.snapshots(spark, DATA)
    extracts = extracts_by_date(rows, "snapshot_date")
    merged = MergeLoader(spark, new_run_dir(spark, "test-merged"), ACCOUNT_SPEC, extract_order())
    merged.load_all(extracts)
    root = new_run_dir(spark, "test-two-part")
    first = TwoPartLoader(spark, root, ACCOUNT_SPEC, extract_order())
    first.load_all(extracts[:3])
    closed = {f for f in data_files(spark, f"{root}/dimension") if "is_active=N" in f[0]}

    staged = first.table.fs  # a load that stopped before its commit leaves a staging folder
    staged.mkdirs(f"{root}/dimension/_staging-stopped/is_active=N")
    resumed = accounts.merge_load(spark, DATA, root=root)
    assert rows_of(resumed) == rows_of(merged.current().select(*ACCOUNT_DIM_COLUMNS))
    assert closed and closed <= set(data_files(spark, f"{root}/dimension"))
    again = TwoPartLoader(spark, root, ACCOUNT_SPEC, extract_order())
    assert again.load_all(extracts) == []
    assert rows_of(again.table.read("2026-02-02")) == rows_of(first.table.read("2026-02-02"))
    with pytest.raises(LoadRefused):
        again.apply(dt.date(2026, 1, 1), extracts[0][1])
    with pytest.raises(LoadRefused):
        again.apply(extracts[-1][0], extracts[-1][1], correction=True)


def test_report_of_loads(spark):
    report = [r.asDict() for r in accounts.two_part_load(spark, DATA).orderBy("load_date").collect()]
    active = {r["snapshot_date"]: r["active_after"] for r in accounts.load_summary(spark, DATA).collect()}
    closed = 0
    for r in report:
        closed += r["closed"]
        assert r["closed_after"] == closed
        assert r["closed_files_kept"] == r["closed_files_before"]
        assert r["bytes_written"] > 0
        assert r["active_after"] == active[r["load_date"]]
    assert report[-1]["closed_files_before"] > 0


def test_cost_of_each_style(spark):
    rows = accounts.snapshots(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    versions = accounts.account_versions(rows)
    active = versions.filter("is_active = 'Y'").select("account_id", *ACCOUNT_SPEC.columns)
    moved = active.withColumn("segment", F.when(F.col("account_id") % 5 == 0, "moved").otherwise(F.col("segment")))
    changed = moved.filter("segment = 'moved'").count()
    costs = {r["style"]: r for r in accounts.load_costs(
        spark, rows, {20: (dt.date(2026, 4, 1), moved)}, ("merge", "two_part", "insert_only", "snapshot")).collect()}
    stored, open_, log = versions.count(), active.count(), accounts.insert_only_log(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").count()
    assert {k: r["rows_after"] for k, r in costs.items()} == {
        "merge": stored + changed, "two_part": stored + changed, "insert_only": log + 2 * changed, "snapshot": open_}
    assert all(r["changed_keys"] == changed and r["files_written"] > 0 and r["seconds"] > 0 for r in costs.values())
    assert costs["insert_only"]["bytes_written"] < costs["merge"]["bytes_written"]


def test_log_of_versions_equals_the_loaded_log(spark):
    rows = accounts.snapshots(spark, DATA)
    dates = [d for d, _ in extracts_by_date(rows, "snapshot_date")]
    log = log_of_versions(accounts.account_versions(rows), ACCOUNT_SPEC, dates)
    assert rows_of(log.select(*ACCOUNT_DIM_COLUMNS, "load_seq")) == rows_of(accounts.insert_only_log(spark, DATA))
