"""The layered flow: a rerun of the daily run repeats no committed work and gives the same tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dimflow.plans import layers
from dimflow.sources.tables import PartitionedTable
from table_folders import data


def test_daily_run_is_restartable(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/flow"
    first = {r.step: r.rows for r in layers.daily_run(spark, data("sf0.001"), root).collect()}
    second = {r.step: r.rows for r in layers.daily_run(spark, data("sf0.001"), root).collect()}
    assert first == second
    postings = spark.read.parquet(f"{data('sf0.001')}/postings.parquet")
    assert first["bronze_postings"] == postings.count()
    assert first["silver_postings"] <= postings.select("posting_id").distinct().count()


def test_silver_accounts_segments_are_canonical(spark):
    segs = {r.segment for r in layers.silver_accounts(spark, data("odd")).select("segment").distinct().collect()}
    assert segs <= set(layers.CANONICAL_SEGMENTS) | {None}


def test_corrections_move_postings_between_silver_and_quarantine(spark):
    """Corrections made up for the test: a posting gets a good code, another a bad one, a third a new date."""
    postings = spark.read.parquet(f"{data('sf0.001')}/postings.parquet")
    snapshots = spark.read.parquet(f"{data('sf0.001')}/account_snapshots.parquet")
    good = layers.clean(layers.checked_postings(postings, snapshots)).orderBy("posting_id").limit(3).cache()
    state = layers.silver_state(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/silver")
    ids = [r.posting_id for r in good.orderBy("posting_id").collect()]
    assert layers.merge_silver(state, good, snapshots, ["clean"]).count() == 3  # a feed without a bad row
    bad = good.filter(F.col("posting_id") == ids[0]).withColumns({"currency": F.lit("EU\n"), "source_seq": F.lit(50)})
    moved = good.filter(F.col("posting_id") == ids[1]).withColumns(
        {"value_date": F.lit("2031-01-01").cast("date"), "source_seq": F.lit(50)})
    silver = layers.merge_silver(state, bad.unionByName(moved), snapshots, ["second"])
    assert {r.posting_id: str(r.value_date) for r in silver.collect() if r.posting_id == ids[1]} == {ids[1]: "2031-01-01"}
    assert [r.posting_id for r in layers.quarantined(state.read()).collect()] == [ids[0]]
    mended = bad.withColumns({"currency": F.lit("EUR"), "source_seq": F.lit(51)})
    assert layers.merge_silver(state, mended, snapshots, ["third"]).count() == 3
    assert layers.quarantined(state.read()).count() == 0


def test_postings_held_back_do_not_rewrite_their_value_date(spark):
    """A posting with an account made up for the test waits in quarantine until that account comes."""
    postings = spark.read.parquet(f"{data('sf0.001')}/postings.parquet")
    snapshots = spark.read.parquet(f"{data('sf0.001')}/account_snapshots.parquet")
    good = layers.clean(layers.checked_postings(postings, snapshots)).orderBy("posting_id").limit(2).cache()
    ids = [r.posting_id for r in good.orderBy("posting_id").collect()]
    day = F.when(F.col("posting_id") == ids[0], "2031-01-01").otherwise("2031-01-02").cast("date")
    good = good.withColumn("value_date", day)
    held = good.filter(F.col("posting_id") == ids[0]).withColumn("account_id", F.lit(-1).cast("bigint"))
    other = good.filter(F.col("posting_id") == ids[1])
    state = layers.silver_state(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/silver")
    assert layers.merge_silver(state, held, snapshots, ["first"]).count() == 0
    assert layers.merge_silver(state, other, snapshots, ["second"]).count() == 1
    assert state.changed_by("second") == ["2031-01-02"]
    arrived = snapshots.unionByName(snapshots.limit(1).withColumn("account_id", F.lit(-1).cast("bigint")))
    assert layers.merge_silver(state, other.limit(0), arrived, ["third"]).count() == 2
    assert state.changed_by("third") == ["2031-01-01"]


def test_second_day_on_the_same_root_equals_one_run(spark):
    folder, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/flow"
    for name in ("postings", "account_snapshots", "control_totals"):
        rows = spark.read.parquet(f"{data('sf0.001')}/{name}.parquet")
        rows.write.parquet(f"{folder}/day2/{name}.parquet")
        if name == "postings":
            batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
            rows = rows.filter(F.col("batch_id").isin(batches[::2]))
        elif name == "account_snapshots":
            rows = rows.filter("snapshot_date < '2026-02-10'")
        rows.write.parquet(f"{folder}/day1/{name}.parquet")
    layers.daily_run(spark, f"{folder}/day1", root)
    second = {r.step: r.rows for r in layers.daily_run(spark, f"{folder}/day2", root).collect()}
    assert second == {r.step: r.rows for r in layers.daily_run(spark, f"{folder}/day2").collect()}


def test_incremental_run_stopped_and_resumed_ends_like_one_run(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/flow"
    replace, replaced = PartitionedTable.replace, []

    def counted(self, rows, emptied=(), labels=()):
        if self.root.endswith("/gold"):
            if len(replaced) == 2:
                raise OSError("stopped")  # after silver and the changes of the third run
            replaced.append(set(emptied))
        replace(self, rows, emptied, labels)
    monkeypatch.setattr(PartitionedTable, "replace", counted)
    with pytest.raises(OSError):
        layers.incremental_run(spark, data("sf0.001"), root)
    monkeypatch.undo()

    rows = layers.incremental_run(spark, data("sf0.001"), root).orderBy("value_date", "run_date").collect()
    last = {}
    for r in rows:
        assert (r.postings_before, r.amount_before) == last.get(r.value_date, (0, 0))
        last[r.value_date] = (r.postings_after, r.amount_after)
    whole = layers.value_date_totals(layers.silver_postings(spark, data("sf0.001"))).collect()
    assert {d: t for d, t in last.items() if t[0]} == {r.value_date: (r.postings, r.amount) for r in whole}
    runs = sorted({r.run_date for r in rows})
    assert replaced[1] == {str(r.value_date) for r in rows if r.run_date == runs[1]} and len(replaced[1]) < len(replaced[0])
    assert layers.incremental_run(spark, data("sf0.001"), root).count() == len(rows)
