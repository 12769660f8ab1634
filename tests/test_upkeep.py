"""Upkeep of stored tables: compacted logs, repaired histories, restored partitions, size and skew watches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from dimflow.operators.quality import validate_history
from dimflow.operators.scd2 import repair_history
from dimflow.operators.scd2_loads import InsertOnlyLoader, extracts_by_date, repair_stored_history
from dimflow.plans import accounts, postings
from dimflow.plans.common import ACCOUNT_SPEC, HISTORY_SPEC, extract_order, table
from dimflow.session import data_files, new_run_dir
from dimflow.sources.tables import PartitionedTable, VersionedTable
from table_folders import data


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_compacted_log_goes_on_like_a_whole_one(spark):
    extracts = extracts_by_date(accounts.snapshots(spark, data("odd")), "snapshot_date")
    whole = InsertOnlyLoader(spark, new_run_dir(spark, "test-log"), ACCOUNT_SPEC, extract_order())
    whole.load_all(extracts)
    root = new_run_dir(spark, "test-compacted")
    loader = InsertOnlyLoader(spark, root, ACCOUNT_SPEC, extract_order())
    loader.compact()  # nothing to do yet
    loader.load_all(extracts[:-2])
    before = loader.read().count()
    loader.compact()
    once = rows_of(loader.read())
    assert len(once) < before
    loader.compact()
    assert rows_of(loader.read()) == once
    assert not [f for f, _ in data_files(spark, root) if "/log/load_seq=" in f]

    later = InsertOnlyLoader(spark, root, ACCOUNT_SPEC, extract_order())  # as after a restart
    later.load_all(extracts)
    appended = F.col("load_seq") > len(extracts) - 2
    columns = whole.read().columns
    assert rows_of(later.read().filter(appended).select(columns)) == rows_of(whole.read().filter(appended))
    later.compact()
    assert later.read().groupBy("account_id", "effective_from").count().filter("count > 1").isEmpty()


def test_repaired_history_is_valid_and_stays_as_it_is(spark):
    stored = table(spark, data("odd"), "account_history")
    run = new_run_dir(spark, "test-repair")
    history, audit = VersionedTable(spark, f"{run}/history"), VersionedTable(spark, f"{run}/audit")
    history.commit(stored, "stored")
    for _ in range(2):
        repair_stored_history(history, audit, HISTORY_SPEC, "repair")
    repaired = history.read().drop("repaired")
    assert validate_history(repaired, HISTORY_SPEC).isEmpty()
    assert repaired.select("account_id").distinct().count() == stored.select("account_id").distinct().count()
    again = repair_history(repaired, HISTORY_SPEC)
    assert again.filter("repaired").isEmpty() and rows_of(again.drop("repaired")) == rows_of(repaired)
    distinct = {tuple(r) for r in stored.collect()}
    assert {tuple(r) for r in audit.read().collect()} == distinct - {tuple(r) for r in repaired.select(stored.columns).collect()}


def stop_after(monkeypatch, parts, renames):
    """Let the table's file system fail once it has renamed so many paths."""
    left, rename = [renames], parts.fs.rename

    def failing(source, target):
        if not left[0]:
            raise OSError("stopped")
        left[0] -= 1
        rename(source, target)
    monkeypatch.setattr(parts.fs, "rename", failing)


@pytest.mark.parametrize("renames", range(5))
def test_replacement_stopped_anywhere_leaves_all_partitions_readable(spark, monkeypatch, renames):
    root = new_run_dir(spark, "test-replace")
    rows = spark.range(40).select((F.col("id") % 4).alias("d"), F.col("id").alias("v"))
    PartitionedTable(spark, root, "d").replace(rows)
    kept = {f for f in data_files(spark, root) if "/d=3/" in f[0]}
    stopped = PartitionedTable(spark, root, "d")
    stop_after(monkeypatch, stopped, renames)
    with pytest.raises(OSError):
        stopped.replace(stopped.read().filter("d < 2").withColumn("v", F.col("v") + 100), ["2"], ["correction"])
    table_now = PartitionedTable(spark, root, "d")
    found = Counter((r.d, r.v >= 100) for r in table_now.read().collect())
    assert found == Counter({(0, True): 10, (1, True): 10, (3, False): 10})
    assert table_now.log.committed() == {"correction"}
    assert kept == {f for f in data_files(spark, root) if "/d=3/" in f[0] and "/_replaced/" not in f[0]}


def test_skew_watch_resumes_from_stored_summaries(spark):
    root = new_run_dir(spark, "test-skew")
    first = rows_of(postings.skew_watch(spark, data("sf0.001"), root))
    files = set(data_files(spark, root))
    assert first and rows_of(postings.skew_watch(spark, data("sf0.001"), root)) == first
    assert set(data_files(spark, root)) == files


def test_size_watch_follows_the_loads(spark):
    root = new_run_dir(spark, "test-size")
    watch = accounts.dimension_size_watch(spark, data("odd"), root, limit=60_000).orderBy("load_date").collect()
    active = {r.snapshot_date: r.active_after for r in accounts.load_summary(spark, data("odd")).collect()}
    assert all(r.active == active[r.load_date] for r in watch)
    assert [r.versions for r in watch] == sorted(r.versions for r in watch)
    stored = sum(size for path, size in data_files(spark, f"{root}/dimension")
                 if "is_active=Y" not in path or f"__{watch[-1].load_date}/" in path)
    assert watch[-1].bytes == stored
    assert watch[0].bytes_per_day is None
    assert all((r.days_to_limit == 0) == r.over_limit for r in watch if r.days_to_limit is not None)
    assert rows_of(accounts.dimension_size_watch(spark, data("odd"), root, limit=60_000)) == sorted(map(tuple, watch), key=str)
