"""Type 2 loads on small hand-built extracts: the rules one by one, and properties on random histories.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimflow.functions.hashing import PLAIN, SAFE, row_hash
from dimflow.operators import scd2
from dimflow.operators.scd2 import LoadRefused, Scd2Spec
from dimflow.operators.scd2_loads import InsertOnlyLoader, MergeLoader, SnapshotLoader
from dimflow.session import new_run_dir

SPEC = Scd2Spec(columns=("segment", "name"))
D = dt.date.fromisoformat


def order():
    return [F.col("account_id")]
SCHEMA = "account_id bigint, segment string, name string"


def extract(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def _sort_key(row):
    return tuple((v is None, v if v is not None else "") for v in row)


def rows_of(df, cols=("account_id", "segment", "name", "effective_from", "effective_to", "is_active")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_sort_key)


def merge(spark, loads, spec=SPEC):
    loader = MergeLoader(spark, new_run_dir(spark, "test-merge"), spec, order())
    loader.load_all([(D(d), extract(spark, r)) for d, r in loads])
    return loader


def test_change_closes_the_day_before_and_opens_a_version(spark):
    loader = merge(spark, [("2026-01-01", [(1, "Retail", "A")]), ("2026-02-25", [(1, "SME", "A")])])
    assert rows_of(loader.current()) == [
        (1, "Retail", "A", D("2026-01-01"), D("2026-02-24"), "N"),
        (1, "SME", "A", D("2026-02-25"), dt.date(9999, 12, 31), "Y")]
    dim = loader.current()
    assert [r.segment for r in scd2.as_of(dim, SPEC, "2026-02-24").collect()] == ["Retail"]
    assert scd2.as_of(dim, SPEC, "2026-02-24", end="exclusive").count() == 0


def test_untracked_change_absent_key_and_repeat_open_nothing(spark):
    loader = merge(spark, [("2026-01-01", [(1, "Retail", "A"), (2, "SME", "B")]),
                           ("2026-01-02", [(1, "Retail", "A renamed")])])
    out = rows_of(loader.current())
    assert out == [(1, "Retail", "A", D("2026-01-01"), dt.date(9999, 12, 31), "Y"),
                   (2, "SME", "B", D("2026-01-01"), dt.date(9999, 12, 31), "Y")]
    assert loader.apply(D("2026-01-02"), extract(spark, [(1, "Other", "A")])) is False
    assert rows_of(loader.current()) == out


def test_null_and_empty_segments_are_changes(spark):
    loader = merge(spark, [("2026-01-01", [(1, None, "A")]), ("2026-01-02", [(1, "", "A")]),
                           ("2026-01-03", [(1, "", "A")])])
    assert rows_of(loader.current()) == [
        (1, "", "A", D("2026-01-02"), dt.date(9999, 12, 31), "Y"),
        (1, None, "A", D("2026-01-01"), D("2026-01-01"), "N")]


def test_back_dated_load_is_refused_and_changes_nothing(spark):
    loader = merge(spark, [("2026-02-25", [(1, "Retail", "A")])])
    before = rows_of(loader.current())
    with pytest.raises(LoadRefused):
        loader.apply(D("2026-02-01"), extract(spark, [(1, "SME", "A")]))
    assert rows_of(loader.current()) == before


def test_same_day_correction_replaces_or_reverts_without_closures(spark):
    loader = merge(spark, [("2026-01-01", [(1, "Retail", "A"), (2, "Retail", "B")]),
                           ("2026-02-25", [(1, "SME", "A"), (2, "Wealth", "B"), (3, "SME", "C")])])
    loader.apply(D("2026-02-25"), extract(spark, [(1, "Retail", "A"), (2, "Private", "B"), (3, "Corporate", "C")]),
                 correction=True)
    assert rows_of(loader.current()) == [
        (1, "Retail", "A", D("2026-01-01"), dt.date(9999, 12, 31), "Y"),
        (2, "Private", "B", D("2026-02-25"), dt.date(9999, 12, 31), "Y"),
        (2, "Retail", "B", D("2026-01-01"), D("2026-02-24"), "N"),
        (3, "Corporate", "C", D("2026-02-25"), dt.date(9999, 12, 31), "Y")]


def test_null_keys_are_quarantined_and_duplicates_resolved(spark):
    loader = merge(spark, [("2026-01-01", [(None, "Retail", "X"), (1, "SME", "A"), (1, "SME", "A")])])
    assert rows_of(loader.current()) == [(1, "SME", "A", D("2026-01-01"), dt.date(9999, 12, 31), "Y")]
    assert spark.read.parquet(f"{loader.quarantine_path}/null_keys").count() == 1


def test_new_column_is_payload_only(spark):
    spec = Scd2Spec(columns=("segment", "name"), extra_columns=True)
    loader = MergeLoader(spark, new_run_dir(spark, "test-evolve"), spec, order())
    loader.apply(D("2026-01-01"), extract(spark, [(1, "Retail", "A")]))
    loader.apply(D("2026-01-02"), extract(spark, [(1, "Retail", "A", "high"), (2, "SME", "B", "low")],
                                          SCHEMA + ", kyc string"))
    out = sorted((r.account_id, r.kyc) for r in loader.current().collect())
    assert out == [(1, None), (2, "low")]


def test_hash_encodings(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), (None, None), ("", None)], "x string, y string")
    safe = [r[0] for r in df.select(row_hash(["x", "y"], SAFE)).collect()]
    plain = [r[0] for r in df.select(row_hash(["x", "y"], PLAIN)).collect()]
    assert len(set(safe)) == 4
    assert plain[0] == plain[1] and plain[2] == plain[3]


def expected_history(loads):
    """Type 2 history computed directly in Python from the ordered extracts."""
    present = {}
    for d, rows in sorted(loads):
        for key, seg, name in rows:
            present.setdefault(key, []).append((D(d), seg, name))
    out = []
    for key, seq in present.items():
        kept = [seq[0]] + [cur for prev, cur in zip(seq, seq[1:]) if cur[1] != prev[1]]
        for i, (start, seg, name) in enumerate(kept):
            end = kept[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(kept) else dt.date(9999, 12, 31)
            out.append((key, seg, name, start, end, "Y" if i + 1 == len(kept) else "N"))
    return sorted(out, key=_sort_key)


segments = st.sampled_from(["Retail", "SME", "retail", "", None])
extract_rows = st.lists(st.tuples(st.integers(1, 6), segments, st.sampled_from(["A", "B"])), max_size=6,
                        unique_by=lambda r: r[0])
histories = st.lists(extract_rows, min_size=1, max_size=3)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.generate])
@given(histories)
@example([[], [(1, "Retail", "A"), (2, None, "B")], [(1, "retail", "A"), (2, "", "B"), (3, "SME", "A")]])
def test_all_three_load_styles_agree_with_a_direct_history(spark, history):
    loads = [(f"2026-01-{i + 1:02d}", rows) for i, rows in enumerate(history)]
    want = expected_history(loads)
    extracts = [(D(d), extract(spark, rows)) for d, rows in loads]
    merged = MergeLoader(spark, new_run_dir(spark, "prop-merge"), SPEC, order())
    merged.load_all(extracts)
    assert (rows_of(merged.current()) if merged.current() is not None else []) == want
    log = InsertOnlyLoader(spark, new_run_dir(spark, "prop-log"), SPEC, order())
    log.load_all(extracts)
    resolved = scd2.resolve_log(log.read(), SPEC) if log.read() is not None else None
    assert (rows_of(resolved) if resolved is not None else []) == want
    snap = SnapshotLoader(spark, new_run_dir(spark, "prop-snap"), SPEC, order())
    snap.load_all(extracts)
    assert (rows_of(snap.current()) if snap.current() is not None else []) == [r for r in want if r[5] == "Y"]
    # reloading every date changes nothing
    merged.load_all(extracts)
    assert (rows_of(merged.current()) if merged.current() is not None else []) == want
