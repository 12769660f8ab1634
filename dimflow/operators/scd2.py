"""Type 2 slowly changing dimensions.

A dimension holds one row per version of a business key: the tracked and
untracked values of that version, a hash of the tracked columns, the first and
last valid day and an active flag. A load compares a source extract (one row
per key) with the active versions:

* a key with no active version opens one (new),
* a key whose tracked values differ gets its active version closed on the day
  before the load date and a new version opened (changed),
* anything else changes nothing: absent keys stay active and changes of
  untracked columns open no version.

All functions here are lazy DataFrame transformations; writing is left to the
caller (:mod:`dimflow.operators.scd2_loads`). Each load takes its load date as an
argument, never from the clock, so backfills and reruns are deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.hashing import SAFE, row_hash
from dimflow.operators.dedup import latest_per_key

OPEN_END = dt.date(9999, 12, 31)
ACTIVE, CLOSED = "Y", "N"


class LoadRefused(ValueError):
    """A load that would corrupt the history: back-dated, or with invalid keys."""


@dataclass(frozen=True)
class Scd2Spec:
    """Columns of a versioned dimension.

    ``columns`` is the ordered payload (tracked and untracked values); ``tracked``
    is the subset whose change opens a version. With ``extra_columns`` any
    further source column (not in ``exclude``) is carried as untracked payload,
    so a new source column never opens a version.
    """

    keys: tuple[str, ...] = ("account_id",)
    tracked: tuple[str, ...] = ("segment",)
    columns: tuple[str, ...] = ("segment", "account_name", "city", "branch_code", "balance")
    extra_columns: bool = False
    exclude: tuple[str, ...] = ()
    encoding: str = SAFE
    seq_col: str | None = None
    hash_col: str = "hash_val"
    from_col: str = "effective_from"
    to_col: str = "effective_to"
    active_col: str = "is_active"

    def payload(self, source_columns: Sequence[str]) -> list[str]:
        cols = list(self.columns)
        if self.extra_columns:
            skip = set(cols) | set(self.keys) | set(self.exclude) | set(self.meta())
            cols += [c for c in source_columns if c not in skip]
        return cols

    def meta(self) -> list[str]:
        m = [self.hash_col, self.from_col, self.to_col, self.active_col]
        return m + ([self.seq_col] if self.seq_col else [])

    def dim_columns(self, payload: Sequence[str]) -> list[str]:
        return list(self.keys) + list(payload) + self.meta()


def _date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def _any(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def active(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Active versions: rows whose flag is exactly 'Y', nothing else filtered."""
    return dim.filter(F.col(spec.active_col) == ACTIVE)


def with_row_hash(df: DataFrame, spec: Scd2Spec, encoding: str | None = None) -> DataFrame:
    return df.withColumn(spec.hash_col, row_hash(list(spec.tracked), encoding or spec.encoding))


def resolve_extract(rows: DataFrame, spec: Scd2Spec, order_by: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Split an extract into (one row per non-NULL key, rows with a NULL key).

    Repeated keys keep the first row under ``order_by`` (for snapshots: the
    latest extraction, whose ties are identical rows).
    """
    null_key = _any([F.col(k).isNull() for k in spec.keys])
    clean = latest_per_key(rows.filter(~null_key), list(spec.keys), list(order_by))
    return clean, rows.filter(null_key)


def tracked_differs(spec: Scd2Spec, prefix: str) -> Column:
    """True when any tracked column differs from ``<prefix><column>`` as exact values, NULL-safe."""
    return _any([~F.col(t).eqNullSafe(F.col(f"{prefix}{t}")) for t in spec.tracked])


def classify(src: DataFrame, dim: DataFrame | None, spec: Scd2Spec,
             carry: Sequence[str] = ()) -> DataFrame:
    """Source rows with ``_class`` new/changed/unchanged and the active version's values.

    One left join on the key; the target side ships only the key, the tracked
    values, the version start and the ``carry`` columns. Adds ``_prev_<col>``
    for those columns of the active version and ``_active_from``.
    """
    if dim is None:
        out = src.withColumn("_has_active", F.lit(None).cast("boolean"))
        for t in list(spec.tracked) + [c for c in carry if c not in spec.tracked]:
            out = out.withColumn(f"_prev_{t}", F.lit(None).cast(src.schema[t].dataType))
        out = out.withColumn("_active_from", F.lit(None).cast("date"))
    else:
        prev_cols = list(spec.tracked) + [c for c in carry if c not in spec.tracked]
        act = active(dim, spec).select(
            *spec.keys, F.lit(True).alias("_has_active"),
            *[F.col(c).alias(f"_prev_{c}") for c in prev_cols],
            F.col(spec.from_col).alias("_active_from"))
        out = src.join(act, list(spec.keys), "left")
    return out.withColumn(
        "_class",
        F.when(F.col("_has_active").isNull(), F.lit("new"))
        .when(tracked_differs(spec, "_prev_"), F.lit("changed"))
        .otherwise(F.lit("unchanged")))


def new_rows(src: DataFrame, dim: DataFrame | None, spec: Scd2Spec) -> DataFrame:
    """Source rows whose key has no active version (keys with only closed versions count as new)."""
    if dim is None:
        return src
    act = active(dim, spec).select(*spec.keys)
    return src.join(act, list(spec.keys), "left_anti")


def changed_rows(src: DataFrame, dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Source rows whose tracked values differ from the active version, with ``previous_<col>``."""
    act = active(dim, spec).select(*spec.keys, *[F.col(t).alias(f"_prev_{t}") for t in spec.tracked])
    out = src.join(act, list(spec.keys), "inner").filter(tracked_differs(spec, "_prev_"))
    for t in spec.tracked:
        out = out.withColumnRenamed(f"_prev_{t}", f"previous_{t}")
    return out


def open_versions(rows: DataFrame, spec: Scd2Spec, load_date: dt.date | str,
                  payload: Sequence[str] | None = None) -> DataFrame:
    """Stamp rows as open versions: from the load date, to 9999-12-31, active."""
    payload = list(payload) if payload is not None else spec.payload(rows.columns)
    cols = [F.col(k) for k in spec.keys] + [F.col(c) for c in payload] + [
        row_hash(list(spec.tracked), spec.encoding).alias(spec.hash_col),
        _date(load_date).alias(spec.from_col),
        F.lit(OPEN_END).alias(spec.to_col),
        F.lit(ACTIVE).alias(spec.active_col)]
    if spec.seq_col:
        cols.append(F.col(spec.seq_col) if spec.seq_col in rows.columns
                    else F.lit(1).cast("bigint").alias(spec.seq_col))
    return rows.select(*cols)


def close_versions(dim: DataFrame, changed_keys: DataFrame, spec: Scd2Spec,
                   load_date: dt.date | str) -> DataFrame:
    """Closure rows: the active versions of changed keys, ending the day before the load."""
    closing = active(dim, spec).join(changed_keys.select(*spec.keys).distinct(), list(spec.keys), "left_semi")
    return (closing.withColumn(spec.to_col, F.date_sub(_date(load_date), 1))
            .withColumn(spec.active_col, F.lit(CLOSED)))


def multi_active_keys(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Keys with more than one distinct active row (repeated identical rows count once)."""
    return (active(dim, spec).dropDuplicates().groupBy(*spec.keys).count()
            .filter(F.col("count") > 1).select(*spec.keys))


def merge_step(dim: DataFrame | None, src: DataFrame, spec: Scd2Spec, load_date: dt.date | str,
               same_day: bool = False, quarantined: DataFrame | None = None) -> DataFrame:
    """The next state of a merged dimension after one load, as one DataFrame.

    ``src`` has one row per key. Expiry of changed versions and the new
    versions are computed together, so the caller writes the next state in a
    single commit and no key is ever left without its active row.

    ``same_day`` applies a corrected extract for the date of the last load:
    a key whose open version started on that date has that version replaced
    by the corrected row, or removed (and the version before it reopened) when
    the corrected values equal that earlier version. No version ends before it
    starts. ``quarantined`` keys are left exactly as they are.
    """
    d = _date(load_date)
    if quarantined is not None:
        src = src.join(quarantined, list(spec.keys), "left_anti")
    payload = spec.payload(src.columns)
    if dim is None:
        return open_versions(src, spec, load_date, payload)

    cls = classify(src, dim, spec)
    if spec.seq_col:
        seqs = dim.groupBy(*spec.keys).agg(F.max(spec.seq_col).alias("_max_seq"))
        cls = cls.join(seqs, list(spec.keys), "left").withColumn(
            spec.seq_col, F.coalesce(F.col("_max_seq") + 1, F.lit(1)).cast("bigint"))
    if same_day:
        before = dim.filter((F.col(spec.to_col) == F.date_sub(d, 1)) & (F.col(spec.active_col) == CLOSED))
        before = before.select(*spec.keys, *[F.col(t).alias(f"_old_{t}") for t in spec.tracked],
                               F.lit(True).alias("_has_old"))
        cls = cls.join(before, list(spec.keys), "left").withColumn(
            "_class",
            F.when(F.col("_active_from") == d,
                   F.when(F.col("_has_old") & ~tracked_differs(spec, "_old_"), F.lit("revert"))
                   .otherwise(F.lit("replace")))
            .otherwise(F.col("_class")))

    opened = open_versions(cls.filter(F.col("_class").isin("new", "changed", "replace")),
                           spec, load_date, payload)
    actions = cls.filter(F.col("_class").isin("changed", "replace", "revert")).select(
        *spec.keys, F.col("_class").alias("_action"))

    is_active = F.col(spec.active_col) == ACTIVE
    action = F.col("_action")
    kept = dim.join(actions, list(spec.keys), "left")
    if same_day:
        started_today = is_active & (F.col(spec.from_col) == d)
        kept = kept.filter(~(action.isin("replace", "revert") & started_today).eqNullSafe(True))
        reopen = (action == "revert") & (F.col(spec.to_col) == F.date_sub(d, 1)) & (F.col(spec.active_col) == CLOSED)
    else:
        reopen = F.lit(False)
    close = (action == "changed") & is_active
    # both flags are taken from the stored values before either column changes
    kept = (kept.withColumn("_close", F.coalesce(close, F.lit(False)))
            .withColumn("_reopen", F.coalesce(reopen, F.lit(False))))
    kept = (kept
            .withColumn(spec.to_col, F.when(F.col("_close"), F.date_sub(d, 1))
                        .when(F.col("_reopen"), F.lit(OPEN_END)).otherwise(F.col(spec.to_col)))
            .withColumn(spec.active_col, F.when(F.col("_close"), F.lit(CLOSED))
                        .when(F.col("_reopen"), F.lit(ACTIVE)).otherwise(F.col(spec.active_col)))
            .drop("_action", "_close", "_reopen"))
    return kept.unionByName(opened, allowMissingColumns=True)


def merge_step_one_shuffle(dim: DataFrame, src: DataFrame, spec: Scd2Spec,
                           load_date: dt.date | str, skip_multi_active: bool = False) -> DataFrame:
    """The next state of a merged dimension after one ordinary load, with a single shuffle.

    Equivalent to :func:`merge_step` for a load after the last one: the stored
    versions and the source rows are unioned and partitioned once by key, and
    window aggregates over each key's rows find its active version, its
    source row and its highest load sequence. The dimension is shuffled once
    per load instead of once for the classification and again for the
    closing of changed versions. With ``skip_multi_active`` a key holding
    more than one active row is left exactly as it is.
    """
    d = _date(load_date)
    payload = spec.payload(src.columns)
    keys = list(spec.keys)
    dim_cols = dim.columns
    tagged_dim = dim.withColumn("_src", F.lit(False))
    stamped = open_versions(src, spec, load_date, payload).withColumn("_src", F.lit(True))
    both = tagged_dim.unionByName(stamped, allowMissingColumns=True)
    w = Window.partitionBy(*keys)
    is_src = F.col("_src")
    is_active = ~is_src & (F.col(spec.active_col) == ACTIVE)
    both = (both
            .withColumn("_has_active", F.max(F.when(is_active, F.lit(1))).over(w).isNotNull())
            .withColumn("_has_src", F.max(F.when(is_src, F.lit(1))).over(w).isNotNull()))
    if spec.seq_col:
        top = F.max(F.when(~is_src, F.col(spec.seq_col))).over(w)
        both = both.withColumn(spec.seq_col, F.when(is_src, F.coalesce(top + 1, F.lit(1)))
                               .otherwise(F.col(spec.seq_col)).cast("bigint"))
    held = F.lit(False)
    if skip_multi_active:
        held = F.count(F.when(is_active, F.lit(1))).over(w) > 1
    differs = []
    for t in spec.tracked:
        act = F.first(F.when(is_active, F.struct(F.col(t).alias("v"))), ignorenulls=True).over(w)["v"]
        new = F.first(F.when(is_src, F.struct(F.col(t).alias("v"))), ignorenulls=True).over(w)["v"]
        differs.append(~act.eqNullSafe(new))
    changed = F.col("_has_active") & F.col("_has_src") & _any(differs)
    both = both.withColumn("_changed", changed).withColumn("_held", held)
    close = is_active & F.col("_changed") & ~F.col("_held")
    opened = is_src & (F.col("_changed") | ~F.col("_has_active")) & ~F.col("_held")
    out = (both.filter(~is_src | opened)
           .withColumn(spec.to_col, F.when(close, F.date_sub(d, 1)).otherwise(F.col(spec.to_col)))
           .withColumn(spec.active_col, F.when(close, F.lit(CLOSED)).otherwise(F.col(spec.active_col))))
    extra = [c for c in out.columns if c not in dim_cols and not c.startswith("_")]
    return out.select(*dim_cols, *extra)


def versions_of_extracts(rows: DataFrame, spec: Scd2Spec, date_col: str, order_by: Sequence[Column]) -> DataFrame:
    """The dimension that merge-loading every extract date in order would leave, in one pass.

    A version opens at a key's first extract and wherever its tracked values
    differ from those of the extract before. Rows are shuffled and sorted once,
    by key. Within a date the first row under ``order_by`` counts; rows with a
    NULL key are left out. For reads and reports, which need no stored loads.
    """
    in_order = Window.partitionBy(*spec.keys).orderBy(date_col, *order_by)
    date = F.col(date_col)
    tracked = F.struct(*spec.tracked)
    opened = (rows.dropna(subset=list(spec.keys))
              .withColumn("_day_before", F.lag(date).over(in_order)).filter(~F.col("_day_before").eqNullSafe(date))
              .withColumn("_before", F.lag(tracked).over(in_order)).filter(~F.col("_before").eqNullSafe(tracked))
              .withColumn("_next", F.lead(date).over(in_order)))
    if spec.seq_col:
        opened = opened.withColumn(spec.seq_col, F.row_number().over(in_order).cast("bigint"))
    return opened.select(
        *spec.keys, *spec.payload(rows.columns),
        row_hash(list(spec.tracked), spec.encoding).alias(spec.hash_col),
        date.alias(spec.from_col),
        F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias(spec.to_col),
        F.when(F.col("_next").isNull(), ACTIVE).otherwise(CLOSED).alias(spec.active_col),
        *([spec.seq_col] if spec.seq_col else []))


def insert_only_rows(log_current: DataFrame | None, src: DataFrame, spec: Scd2Spec,
                     load_date: dt.date | str, load_seq: int) -> DataFrame:
    """Rows one insert-only load appends: closures and new versions of changed keys, first versions of new keys.

    ``log_current`` holds each key's current version (see :func:`current_in_log`).
    Nothing already in the log is changed; every appended row carries ``load_seq``.
    """
    seq = spec.seq_col or "load_seq"
    payload = spec.payload(src.columns)
    if log_current is None:
        return open_versions(src, spec, load_date, payload).withColumn(seq, F.lit(load_seq).cast("bigint"))
    cls = classify(src, log_current, spec)
    opened = open_versions(cls.filter(F.col("_class").isin("new", "changed")), spec, load_date, payload)
    changed = cls.filter(F.col("_class") == "changed").select(*spec.keys)
    closures = close_versions(log_current, changed, spec, load_date)
    return (closures.unionByName(opened, allowMissingColumns=True)
            .withColumn(seq, F.lit(load_seq).cast("bigint")))


def insert_only_rows_one_shuffle(log: DataFrame, src: DataFrame, spec: Scd2Spec,
                                 load_date: dt.date | str, load_seq: int) -> DataFrame:
    """The rows one insert-only load appends, with a single shuffle of the log and the source.

    Same rows as :func:`insert_only_rows` over :func:`current_in_log`: the log
    and the stamped source are partitioned once by key, each key's current
    version is its row of highest (load_seq, start), and window aggregates
    compare it with the key's source row.
    """
    seq = spec.seq_col or "load_seq"
    d = _date(load_date)
    payload = spec.payload(src.columns)
    keys = list(spec.keys)
    log_cols = log.columns
    stamped = open_versions(src, spec, load_date, payload).withColumn("_src", F.lit(True))
    both = log.withColumn("_src", F.lit(False)).unionByName(stamped, allowMissingColumns=True)
    w = Window.partitionBy(*keys)
    is_src = F.col("_src")
    order_key = F.struct(F.col(seq), F.col(spec.from_col))
    both = both.withColumn("_top", F.max(F.when(~is_src, order_key)).over(w))
    is_current = ~is_src & (order_key == F.col("_top"))
    both = both.withColumn("_has_src", F.max(F.when(is_src, F.lit(1))).over(w).isNotNull())
    differs = []
    for t in spec.tracked:
        cur = F.first(F.when(is_current, F.struct(F.col(t).alias("v"))), ignorenulls=True).over(w)["v"]
        new = F.first(F.when(is_src, F.struct(F.col(t).alias("v"))), ignorenulls=True).over(w)["v"]
        differs.append(~cur.eqNullSafe(new))
    both = both.withColumn("_changed", F.col("_top").isNotNull() & F.col("_has_src") & _any(differs))
    closure = is_current & F.col("_changed")
    opened = is_src & (F.col("_changed") | F.col("_top").isNull())
    out = (both.filter(closure | opened)
           .withColumn(spec.to_col, F.when(closure, F.date_sub(d, 1)).otherwise(F.col(spec.to_col)))
           .withColumn(spec.active_col, F.when(closure, F.lit(CLOSED)).otherwise(F.col(spec.active_col)))
           .withColumn(seq, F.lit(load_seq).cast("bigint")))
    extra = [c for c in out.columns if c not in log_cols and not c.startswith("_")]
    return out.select(*log_cols, *extra)


def log_of_versions(versions: DataFrame, spec: Scd2Spec, load_dates: Sequence[dt.date]) -> DataFrame:
    """The insert-only log that loads on these dates, in ascending order, leave for a dimension of these versions.

    Each version gives the row that opened it and, once closed, its closure.
    """
    loads = F.array(*map(_date, load_dates))
    def seq_of(day: Column) -> Column:
        return F.array_position(loads, day).cast("bigint").alias(spec.seq_col or "load_seq")
    stored = [c for c in versions.columns if c not in (spec.to_col, spec.active_col)]
    opened = versions.select(*stored, F.lit(OPEN_END).cast("date").alias(spec.to_col), F.lit(ACTIVE).alias(spec.active_col),
                             seq_of(F.col(spec.from_col)))
    closed = versions.filter(F.col(spec.active_col) == CLOSED).select(
        *stored, spec.to_col, spec.active_col, seq_of(F.date_add(spec.to_col, 1)))
    return opened.unionByName(closed)


def current_in_log(log: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Each key's current version in an insert-only log: highest load_seq, then latest start.

    Chosen by order only, never by the active flag, which stays 'Y' on
    superseded rows of an append-only log.
    """
    seq = spec.seq_col or "load_seq"
    return latest_per_key(log, list(spec.keys), [F.col(seq).desc(), F.col(spec.from_col).desc()])


def resolve_log(log: DataFrame, spec: Scd2Spec) -> DataFrame:
    """One row per version: for each (key, start) the row of the highest load_seq, load_seq dropped."""
    seq = spec.seq_col or "load_seq"
    return latest_per_key(log, list(spec.keys) + [spec.from_col], [F.col(seq).desc()]).drop(seq)


def rebuild_active(snapshot: DataFrame | None, src: DataFrame, spec: Scd2Spec,
                   load_date: dt.date | str) -> DataFrame:
    """Next active snapshot: the previous one minus changed keys, plus new versions and new keys."""
    payload = spec.payload(src.columns)
    if snapshot is None:
        return open_versions(src, spec, load_date, payload)
    # the merge of one load, keeping only what stays active: one shuffle of the snapshot
    nxt = merge_step_one_shuffle(snapshot, src, spec, load_date)
    return nxt.filter(F.col(spec.active_col) == ACTIVE)


def as_of(dim: DataFrame, spec: Scd2Spec, date: dt.date | str, end: str = "inclusive") -> DataFrame:
    """Versions valid on ``date``, newest start per key (then highest load_seq).

    ``inclusive`` treats the closing date as the last valid day, which is how
    loads store it. ``exclusive`` applies the strict ``effective_to > date``
    test, under which a key changed by the next day's load has no row.
    """
    d = _date(date)
    if end == "inclusive":
        ends = F.col(spec.to_col) >= d
    elif end == "exclusive":
        ends = F.col(spec.to_col) > d
    else:
        raise ValueError(f"end must be 'inclusive' or 'exclusive', not {end!r}")
    valid = dim.filter((F.col(spec.from_col) <= d) & ends)
    order = [F.col(spec.from_col).desc()] + ([F.col(spec.seq_col).desc()] if spec.seq_col else [])
    return latest_per_key(valid, list(spec.keys), order)


def repair_history(history: DataFrame, spec: Scd2Spec) -> DataFrame:
    """One unbroken timeline per key from a history with overlaps, gaps, wrong flags or repeated rows.

    Of versions that start on the same day, the one with the highest load
    sequence stays. A version ends the day before the next one starts. The last
    one stays closed if it was closed on a possible day, else it is open.
    Adds ``repaired``: whether the end or the flag differs from the stored row.
    No row of a repaired history differs when it is repaired again.
    """
    stored = history.columns
    kept = latest_per_key(history, [*spec.keys, spec.from_col], [F.col(spec.seq_col).desc()])
    start, end, flag = F.col(spec.from_col), F.col(spec.to_col), F.col(spec.active_col)
    following = F.lead(start).over(Window.partitionBy(*spec.keys).orderBy(start))
    stays_closed = (flag == CLOSED) & (start <= end) & (end < _date(OPEN_END))
    rows = kept.withColumn("_next", following).withColumn(
        "_to", F.when(F.col("_next").isNotNull(), F.date_sub("_next", 1)).when(stays_closed, end).otherwise(_date(OPEN_END)))
    rows = rows.withColumn("_flag", F.when(F.col("_to") == _date(OPEN_END), ACTIVE).otherwise(CLOSED))
    rows = rows.withColumn("repaired", ~(end.eqNullSafe(F.col("_to")) & flag.eqNullSafe(F.col("_flag"))))
    return with_row_hash(rows.withColumn(spec.to_col, F.col("_to")).withColumn(spec.active_col, F.col("_flag")),
                         spec).select(*stored, "repaired")


def split_expired(dim: DataFrame, spec: Scd2Spec, cutoff: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """(archive, kept): closed versions that ended before ``cutoff``, and every other row."""
    expired = (F.col(spec.active_col) == CLOSED) & (F.col(spec.to_col) < _date(cutoff))
    return dim.filter(expired), dim.filter(~expired.eqNullSafe(True))
