"""Salted and point-in-time joins equal their plain forms on random facts with hot and NULL keys.

All rows are made up by the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimflow.operators.joins import join_point_in_time, join_time_sliced, salted_join
from dimflow.operators.scd2 import Scd2Spec

keys = st.one_of(st.just(1), st.integers(0, 5), st.none())
facts = st.lists(st.tuples(keys, st.integers(0, 9)), min_size=1, max_size=60)
dims = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=10)
salts = st.lists(st.tuples(st.integers(0, 6), st.integers(1, 5)), max_size=3, unique_by=lambda r: r[0])

SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
                phases=[Phase.explicit, Phase.generate])


@settings(**SETTINGS)
@given(facts, dims, salts, st.sampled_from(["inner", "left"]))
def test_salted_join_equals_plain_join(spark, fact_rows, dim_rows, plan_rows, how):
    fact = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(fact_rows)], "k int, id int, v int")
    dim = spark.createDataFrame(dim_rows, "k int, label string")
    plan = spark.createDataFrame(plan_rows, "k int, salts int")
    salted = Counter(tuple(r) for r in salted_join(fact, dim, ["k"], plan, how, salt_by=["id"])
                     .select("k", "id", "v", "label").collect())
    plain = Counter(tuple(r) for r in fact.join(dim, ["k"], how).select("k", "id", "v", "label").collect())
    assert salted == plain


@settings(**SETTINGS)
@given(facts, salts)
def test_point_in_time_join_matches_a_direct_lookup(spark, fact_rows, plan_rows):
    spec = Scd2Spec(keys=("k",), tracked=("label",), columns=("label",))
    start = dt.date(2026, 1, 1)
    versions = [(k, f"v{k}{j}", start + dt.timedelta(days=3 * j), start + dt.timedelta(days=3 * j + 2))
                for k in range(0, 6) for j in range(3) if (k + j) % 4]
    dim = spark.createDataFrame(versions, "k int, label string, effective_from date, effective_to date")
    rows = [(k, i, start + dt.timedelta(days=v)) for i, (k, v) in enumerate(fact_rows)]
    fact = spark.createDataFrame(rows, "k int, id int, day date")
    plan = spark.createDataFrame(plan_rows, "k int, salts int")
    got = Counter(tuple(r) for r in join_point_in_time(fact, dim, spec, "day", "left", salt_plan=plan,
                                                       salt_by=["id"]).select("id", "label").collect())
    want = Counter()
    for k, i, day in rows:
        match = [lab for vk, lab, f, t in versions if vk == k and f <= day <= t]
        want[(i, match[0] if match else None)] += 1
    assert got == want


def versions_and_facts(spark):
    """A key with a version a day and most of the facts, other keys with few, facts without key, date or version."""
    day = dt.date(2026, 1, 1)
    versions = [(1, f"d{k}", day + dt.timedelta(days=k), day + dt.timedelta(days=k)) for k in range(100)]
    versions += [(k, f"k{k}", day + dt.timedelta(days=k), dt.date(9999, 12, 31)) for k in range(2, 9)]
    versions += [(9, "inverted", day + dt.timedelta(days=9), day), (2, "old", dt.date(2020, 1, 1), dt.date(2020, 2, 1))]
    facts = [(1 if k % 3 else k % 12 or None, k, day + dt.timedelta(days=k * 7 % 130) if k % 50 else None) for k in range(2000)]
    return (spark.createDataFrame(versions, "k int, label string, effective_from date, effective_to date"),
            spark.createDataFrame(facts, "k int, id int, day date"))


def test_time_sliced_join_equals_the_plain_one(spark):
    spec = Scd2Spec(keys=("k",), tracked=("label",), columns=("label",))
    dim, fact = versions_and_facts(spark)
    plan = spark.createDataFrame([(1, 7), (4, 3)], "k int, salts int")
    for how in ("left", "inner"):
        plain = Counter(map(tuple, join_point_in_time(fact, dim, spec, "day", how, "v_").collect()))
        for tasks, slices in ((None, 1), (None, 16), (None, 500), (plan, 16)):
            sliced = join_time_sliced(fact, dim, spec, "day", how, "v_", tasks, slices)
            assert Counter(map(tuple, sliced.collect())) == plain
        assert join_time_sliced(fact.limit(0), dim, spec, "day", how).count() == 0


def test_time_slices_spread_a_key_over_tasks(spark):
    spec = Scd2Spec(keys=("k",), tracked=("label",), columns=("label",))
    dim, fact = versions_and_facts(spark)
    names = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        def tasks_of(joined):
            return joined.filter("k = 1").select(F.spark_partition_id()).distinct().count()
        assert tasks_of(join_point_in_time(fact, dim, spec, "day")) == 1
        assert tasks_of(join_time_sliced(fact, dim, spec, "day")) > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
