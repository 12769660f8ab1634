"""Physical plans: pushdown, partial top-1 before the shuffle, no nested loops, no Python in hot paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_folders import data
from dimflow.operators import scd2
from dimflow.operators.dedup import latest_version
from dimflow.operators.joins import join_point_in_time, salted_join, sized_join
from dimflow.plans import accounts, accounts_sql, common, postings
from oracle import assert_same_rows, duck


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_limits_each_key_before_the_shuffle(spark):
    text = plan(latest_version(common.table(spark, data("sf0.001"), "postings")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_extract_filters_reach_the_scan(spark):
    src = accounts.load_source(accounts.snapshots(spark, data("sf0.001")), "2026-02-25")
    text = plan(src)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2026-02-25)" in text


def test_point_in_time_join_is_an_equi_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = accounts.snapshots(spark, data("sf0.001")).select(
            "account_id", "segment", F.col("snapshot_date").alias("effective_from"),
            F.col("snapshot_date").alias("effective_to"))
        facts = common.table(spark, data("sf0.001"), "postings")
        text = plan(join_point_in_time(facts, dim, common.ACCOUNT_SPEC, "value_date"))
        assert "SortMergeJoin" in text and "NestedLoop" not in text and "Cartesian" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merge_step_runs_without_python(spark):
    rows = accounts.snapshots(spark, data("sf0.001"))
    src = accounts.load_source(rows, "2026-01-19")
    dim = scd2.open_versions(accounts.load_source(rows, "2026-01-05"), common.ACCOUNT_SPEC, "2026-01-05")
    text = plan(scd2.merge_step(dim, src, common.ACCOUNT_SPEC, "2026-01-19"))
    assert "Python" not in text and "NestedLoop" not in text


def test_sized_join_broadcasts_only_below_the_limit(spark):
    p = postings.postings(spark, data("sf0.001"))
    b = common.table(spark, data("sf0.001"), "branches")
    assert "BroadcastHashJoin" in plan(sized_join(p, b, ["branch_code"], "left"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = plan(sized_join(p, b, ["branch_code"], "left", max_broadcast_bytes=1))
        assert "BroadcastHashJoin" not in shuffled
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        # made-up facts: key 1 holds 90% of 20,000 rows; dimension of 10 keys
        facts = spark.range(20000).select(F.when(F.col("id") % 10 < 9, F.lit(1)).otherwise(F.col("id") % 10)
                                          .alias("k"), F.col("id"))
        dim = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
        plan_df = spark.createDataFrame([(1, 32)], "k long, salts int")
        joined = salted_join(facts, dim, ["k"], plan_df, "inner", salt_by=["id"])
        assert joined.count() == facts.join(dim, "k").count()
        sizes = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        plain = facts.join(dim, "k").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert sizes < plain / 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ordinary_merge_load_shuffles_the_dimension_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = accounts.snapshots(spark, data("sf0.001"))
        src = accounts.load_source(rows, "2026-01-19")
        dim = scd2.open_versions(accounts.load_source(rows, "2026-01-05"), common.ACCOUNT_SPEC, "2026-01-05")
        fast = scd2.merge_step_one_shuffle(dim, src, common.ACCOUNT_SPEC, "2026-01-19")
        slow = scd2.merge_step(dim, src, common.ACCOUNT_SPEC, "2026-01-19")
        assert plan(fast).count("Exchange hashpartitioning") < plan(slow).count("Exchange hashpartitioning")
        assert sorted(map(repr, fast.collect())) == sorted(map(repr, slow.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reports_derive_the_dimension_with_one_shuffle_and_as_loads_would(spark):
    folder = data("odd")
    versions = accounts.account_versions(accounts.snapshots(spark, folder))
    assert plan(versions).count("Exchange hashpartitioning") == 1
    assert_same_rows(versions, duck(folder), accounts_sql.ACCOUNT_DIMENSION_SQL)
