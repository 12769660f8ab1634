"""Jobs on the account dimension: type 2 loads from account extracts, reads and reports.

The account dimension tracks ``segment``; name, city, home branch and balance
are untracked payload. Every extract date of ``account_snapshots`` is one
load, applied in ascending order; within a date the latest extraction of a
key wins and rows without a key are quarantined.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.hashing import PLAIN, SAFE, row_hash
from dimflow.operators import scd2
from dimflow.operators.dedup import latest_version
from dimflow.operators.joins import join_point_in_time, join_time_sliced, salted_join
from dimflow.operators.scd2 import Scd2Spec
from dimflow.operators.scd2_loads import (
    InsertOnlyLoader,
    MergeLoader,
    SnapshotLoader,
    TwoPartLoader,
    apply_measured,
    extracts_by_date,
    iso_date,
    repair_stored_history,
    retain_history,
)
from dimflow.operators.quality import validate_history, validate_keys
from dimflow.plans.common import (
    ACCOUNT_DIM_COLUMNS,
    ACCOUNT_SPEC,
    HISTORY_COLUMNS,
    HISTORY_SPEC,
    SNAPSHOT_DATE,
    day,
    extract_order,
    table,
)
from dimflow.plans.postings import salt_plan
from dimflow.session import new_run_dir
from dimflow.sources.tables import CommitLog, PartitionedAppendTable, VersionedTable

REPORTING_DATE = "2026-02-25"
HISTORY_READ_DATE = "2025-06-30"
RETENTION_CUTOFF = "2025-01-01"
MISSED_EXTRACT = "2026-02-16"
BROADCAST_LIMIT = 10 * 1024 * 1024
MIGRATION_FROM, MIGRATION_TO = "2026-01-05", "2026-03-23"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "account_snapshots")


def merge_loader(spark: SparkSession, purpose: str, spec: Scd2Spec = ACCOUNT_SPEC,
                 initial: DataFrame | None = None) -> MergeLoader:
    return MergeLoader(spark, new_run_dir(spark, purpose), spec, extract_order(), initial=initial)


def load_dimension(spark: SparkSession, rows: DataFrame, purpose: str,
                   spec: Scd2Spec = ACCOUNT_SPEC, root: str | None = None) -> DataFrame:
    """The dimension after merge-loading every extract date of ``rows``.

    With ``root``, the folder of an earlier run, loads go on after the last
    date committed there.
    """
    loader = TwoPartLoader(spark, root or new_run_dir(spark, purpose), spec, extract_order())
    loader.load_all(extracts_by_date(rows, SNAPSHOT_DATE))
    return loader.current().select(*ACCOUNT_DIM_COLUMNS)


def account_versions(rows: DataFrame) -> DataFrame:
    """The account dimension as reports read it: derived from the extracts without stored loads."""
    return scd2.versions_of_extracts(rows, ACCOUNT_SPEC, SNAPSHOT_DATE, extract_order()).select(*ACCOUNT_DIM_COLUMNS)


def load_source(rows: DataFrame, load_date: str, spec: Scd2Spec = ACCOUNT_SPEC) -> DataFrame:
    """The resolved source of one load: non-NULL keys, latest extraction per key."""
    extract = rows.filter(F.col(SNAPSHOT_DATE) == F.lit(day(load_date)))
    return scd2.resolve_extract(extract, spec, extract_order())[0]


# -- loads --------------------------------------------------------------------------------

def merge_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The type 2 account dimension after merge-loading every extract date; ``root`` resumes an earlier run."""
    return load_dimension(spark, snapshots(spark, data_dir), "scd2-merge-load", root=root)


def two_part_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What each merge load opened, closed and wrote, and that it left the files of closed versions alone.

    Measurements are kept beside the dimension, so a run resumed in ``root``
    reports the earlier loads too.
    """
    rows = snapshots(spark, data_dir)
    loader = TwoPartLoader(spark, root or new_run_dir(spark, "scd2-two-part"), ACCOUNT_SPEC, extract_order())
    log = CommitLog(spark, f"{loader.root}/costs")
    known, measured = log.committed(), []
    for load_date, extract in extracts_by_date(rows, SNAPSHOT_DATE):
        label = iso_date(load_date)
        cost = apply_measured(loader, load_date, extract)
        if cost is not None:
            closed = {path: size for path, size in cost.before.items() if f"/{ACCOUNT_SPEC.active_col}={scd2.CLOSED}/" in path}
            kept = sum(cost.after.get(path) == size for path, size in closed.items())
            log.record(label, json.dumps([len(closed), kept, sum(cost.written)]))
            loader.table.prune()
        elif label not in known:  # stopped between the load and its record
            log.record(label, json.dumps([None] * 3))
        measured.append((load_date, *json.loads(log.note(label))))
    files = spark.createDataFrame(measured, "load_date date, closed_files_before long, closed_files_kept long, bytes_written long")

    dim = loader.current()
    opened = dim.groupBy(F.col("effective_from").alias("load_date")).agg(F.count("*").alias("opened"))
    closed = (dim.filter(F.col("is_active") == scd2.CLOSED).groupBy(F.date_add("effective_to", 1).alias("load_date"))
              .agg(F.count("*").alias("closed")))
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a load
    return (files.join(opened, "load_date", "left").join(closed, "load_date", "left").fillna(0, ["opened", "closed"])
            .withColumn("closed_after", F.sum("closed").over(so_far))
            .withColumn("active_after", F.sum("opened").over(so_far) - F.col("closed_after"))
            .select("load_date", "opened", "closed", "active_after", "closed_after", "closed_files_before",
                    "closed_files_kept", "bytes_written"))


def dimension_size_watch(spark: SparkSession, data_dir: str, root: str | None = None,
                         limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Size of the stored dimension after every load, and the days until it outgrows what a join may broadcast.

    The projection is a straight line from the first load to each later one.
    Measurements are kept beside the dimension, so a run resumed in ``root``
    reports the earlier loads too.
    """
    loader = TwoPartLoader(spark, root or new_run_dir(spark, "dimension-size"), ACCOUNT_SPEC, extract_order())
    log = CommitLog(spark, f"{loader.root}/sizes")
    known, measured = log.committed(), []
    for load_date, extract in extracts_by_date(snapshots(spark, data_dir), SNAPSHOT_DATE):
        label = iso_date(load_date)
        loader.apply(load_date, extract)
        if label not in known:
            if loader.table.last_label() == label:
                counts = loader.current().agg(F.count("*"), F.count_if(F.col("is_active") == scd2.ACTIVE)).first()
                log.record(label, json.dumps([*counts, loader.table.stored_bytes()]))
            else:  # loaded by a run that did not measure
                log.record(label, json.dumps([None] * 3))
            loader.table.prune()
        measured.append((load_date, *json.loads(log.note(label))))
    sizes = spark.createDataFrame(measured, "load_date date, versions long, active long, bytes long")
    so_far = Window.orderBy("load_date")  # one row a load
    days = F.date_diff("load_date", F.first("load_date").over(so_far))
    grown = F.col("bytes") - F.first("bytes").over(so_far)
    per_day, over = F.col("bytes_per_day"), F.col("over_limit")
    return (sizes.withColumn("over_limit", F.col("bytes") > limit)
            .withColumn("bytes_per_day", F.when(days > 0, grown / days))
            .withColumn("days_to_limit", F.when(over, 0.0).when(per_day > 0, (limit - F.col("bytes")) / per_day)))


def load_costs(spark: SparkSession, rows: DataFrame, extracts: dict[int, tuple[dt.date, DataFrame]],
               styles: tuple[str, ...] = ("merge", "insert_only", "snapshot")) -> DataFrame:
    """Time, files and bytes that one load costs in each style, for extracts with different shares of changed keys.

    ``rows`` holds the extracts loaded before, ``extracts`` a load date and
    extract for each share (``churn_pct``). Every load starts from its own
    stored copy of the state that the earlier loads leave.
    """
    run = new_run_dir(spark, "scd2-load-cost")
    dates = [d for d, _ in extracts_by_date(rows, SNAPSHOT_DATE)]
    account_versions(rows).write.parquet(f"{run}/versions")
    versions = spark.read.parquet(f"{run}/versions")
    order = [F.col("account_id")]
    measured = []
    for churn, (load_date, extract) in extracts.items():
        source = scd2.resolve_extract(extract, ACCOUNT_SPEC, order)[0]
        changed = scd2.changed_rows(source, versions, ACCOUNT_SPEC).count()
        for style in styles:
            root = f"{run}/{style}-{churn}"
            if style == "insert_only":
                loader = InsertOnlyLoader(spark, root, ACCOUNT_SPEC, order)
                staging = loader.table.stage(scd2.log_of_versions(versions, ACCOUNT_SPEC, dates))
                for seq, d in enumerate(dates, 1):
                    loader.table.commit_unit(staging, str(seq), iso_date(d))
                loader.table.discard(staging)
            else:
                kind = {"merge": MergeLoader, "two_part": TwoPartLoader, "snapshot": SnapshotLoader}[style]
                loader = kind(spark, root, ACCOUNT_SPEC, order)
                loader.table.commit(scd2.active(versions, ACCOUNT_SPEC) if style == "snapshot" else versions, iso_date(dates[-1]))
            cost = apply_measured(loader, load_date, extract)
            after = loader.read() if style == "insert_only" else loader.current()
            measured.append((style, churn, changed, after.count(), len(cost.written), sum(cost.written), cost.seconds))
    return spark.createDataFrame(measured, "style string, churn_pct int, changed_keys long, rows_after long, "
                                           "files_written long, bytes_written long, seconds double")


def merge_two_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`merge_load`, tracking segment and city with the collision-safe hash."""
    spec = Scd2Spec(tracked=("segment", "city"), columns=ACCOUNT_SPEC.columns)
    return load_dimension(spark, snapshots(spark, data_dir), "scd2-two-tracked", spec)


def merge_onto_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-load every extract date onto the stored history; keys with two active rows are set aside."""
    base = table(spark, data_dir, "account_history").dropDuplicates(["account_id", "load_seq"])
    loader = merge_loader(spark, "scd2-onto-history", HISTORY_SPEC, initial=base)
    loader.load_all(extracts_by_date(snapshots(spark, data_dir), SNAPSHOT_DATE))
    out = scd2.with_row_hash(loader.current(), HISTORY_SPEC)
    return out.select(*HISTORY_COLUMNS)


def insert_only_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The append-only account log after every extract date: closures, new versions, new keys; ``root`` resumes a run."""
    loader = InsertOnlyLoader(spark, root or new_run_dir(spark, "scd2-insert-only"), ACCOUNT_SPEC, extract_order())
    loader.load_all(extracts_by_date(snapshots(spark, data_dir), SNAPSHOT_DATE))
    return loader.read().select(*ACCOUNT_DIM_COLUMNS, "load_seq")


def compact_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The account log, compacted after the load of the reporting date and loaded on from there; ``root`` resumes a run."""
    loader = InsertOnlyLoader(spark, root or new_run_dir(spark, "scd2-log-compact"), ACCOUNT_SPEC, extract_order())
    extracts = extracts_by_date(snapshots(spark, data_dir), SNAPSHOT_DATE)
    loader.load_all([e for e in extracts if e[0] <= day(REPORTING_DATE)])
    if not loader.base.labels():
        loader.compact()
    loader.load_all(extracts)
    return loader.read().select(*ACCOUNT_DIM_COLUMNS, "load_seq")


def resolve_insert_only_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insert-only log resolved to one row per version; equals the merged dimension."""
    log = insert_only_log(spark, data_dir)
    return scd2.resolve_log(log, ACCOUNT_SPEC).select(*ACCOUNT_DIM_COLUMNS)


def snapshot_rebuild(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The active-account snapshot, replaced after every load from a staged copy; ``root`` resumes an earlier run."""
    loader = SnapshotLoader(spark, root or new_run_dir(spark, "scd2-snapshot"), ACCOUNT_SPEC, extract_order())
    loader.load_all(extracts_by_date(snapshots(spark, data_dir), SNAPSHOT_DATE))
    return loader.current().select(*ACCOUNT_DIM_COLUMNS)


def merge_extracts(spark: SparkSession, extracts, purpose: str = "scd2-extracts") -> MergeLoader:
    """Merge-load a list of (load date, extract) pairs whose later extracts may carry new columns.

    New columns are untracked payload: NULL on versions opened before they
    appear, never opening or closing a version.
    """
    spec = Scd2Spec(columns=ACCOUNT_SPEC.columns, extra_columns=True,
                    exclude=(SNAPSHOT_DATE, "extracted_at", "risk_rating", "opened_on"))
    loader = merge_loader(spark, purpose, spec)
    loader.load_all(extracts)
    return loader


def correct_load(spark: SparkSession, rows: DataFrame, load_date: str, corrected: DataFrame,
                 refused_date: str | None = None) -> DataFrame:
    """Load every extract up to ``load_date``, then apply a corrected extract for that date.

    The correction replaces that day's versions without closures. A further
    extract dated ``refused_date`` (before the last load) must be refused and
    changes nothing.
    """
    loader = merge_loader(spark, "scd2-correction")
    extracts = [e for e in extracts_by_date(rows, SNAPSHOT_DATE) if e[0] <= day(load_date)]
    loader.load_all(extracts)
    loader.apply(day(load_date), corrected, correction=True)
    if refused_date is not None:
        try:
            loader.apply(day(refused_date), rows.filter(F.col(SNAPSHOT_DATE) == F.lit(day(load_date))))
        except scd2.LoadRefused:
            pass
        else:
            raise AssertionError("a back-dated extract was applied")
    return loader.current().select(*ACCOUNT_DIM_COLUMNS)


def backfill_extract(history: VersionedTable, rows: DataFrame, load_date: str) -> None:
    """Commit the dimension that loads of all extracts in ``rows``, the late one of ``load_date`` too, would have left.

    A backfill that was committed before changes nothing.
    """
    label = f"backfill-{load_date}"
    if label not in history.labels():
        history.commit(account_versions(rows), label)


def backfill_missed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work a late account extract into the dimension at its own date; returns each version this corrects."""
    run = new_run_dir(spark, "scd2-backfill")
    rows = snapshots(spark, data_dir)
    late = F.col(SNAPSHOT_DATE) == F.lit(day(MISSED_EXTRACT))
    history = VersionedTable(spark, f"{run}/dimension")
    history.commit(account_versions(rows.filter(~late)), "loads")
    rows.filter(late & F.col("account_id").isNull()).write.parquet(f"{run}/quarantine")
    backfill_extract(history, rows, MISSED_EXTRACT)

    key = ["account_id", "effective_from"]
    old = history.read("loads").select(*key, F.col("segment").alias("_old"), F.col("effective_to").alias("old_effective_to"))
    new = history.read().select(*key, F.col("segment").alias("_new"), F.col("effective_to").alias("new_effective_to"))
    change = (F.when(F.col("old_effective_to").isNull(), "added").when(F.col("new_effective_to").isNull(), "removed")
              .otherwise("redated"))
    return (old.join(new, key, "full").filter(~F.col("old_effective_to").eqNullSafe(F.col("new_effective_to")))
            .select(*key, change.alias("change"), F.coalesce("_new", "_old").alias("segment"),
                    "old_effective_to", "new_effective_to"))


# -- one load, step by step ---------------------------------------------------------------

def _before_reporting_load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The dimension before the reporting-date load, and the source of that load."""
    rows = snapshots(spark, data_dir)
    earlier = rows.filter(F.col(SNAPSHOT_DATE) < F.lit(day(REPORTING_DATE)))
    return account_versions(earlier), load_source(rows, REPORTING_DATE)


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows of the reporting-date load whose account has no active version."""
    dim, src = _before_reporting_load(spark, data_dir)
    out = scd2.with_row_hash(scd2.new_rows(src, dim, ACCOUNT_SPEC), ACCOUNT_SPEC)
    return out.select("account_id", "account_name", "segment", "city", "branch_code", "balance", "hash_val")


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows of the reporting-date load whose segment differs from the active version."""
    dim, src = _before_reporting_load(spark, data_dir)
    out = scd2.with_row_hash(scd2.changed_rows(src, dim, ACCOUNT_SPEC), ACCOUNT_SPEC)
    return out.select("account_id", "account_name", "segment", "city", "branch_code", "balance",
                      "hash_val", "previous_segment")


def opened_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed rows of the reporting-date load stamped as open versions."""
    dim, src = _before_reporting_load(spark, data_dir)
    cls = scd2.classify(src, dim, ACCOUNT_SPEC).filter(F.col("_class").isin("new", "changed"))
    return scd2.open_versions(cls, ACCOUNT_SPEC, day(REPORTING_DATE), list(ACCOUNT_SPEC.columns)) \
        .select(*ACCOUNT_DIM_COLUMNS)


def closure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure rows ending the active versions of keys changed by the reporting-date load."""
    dim, src = _before_reporting_load(spark, data_dir)
    changed = scd2.changed_rows(src, dim, ACCOUNT_SPEC).select("account_id")
    return scd2.close_versions(dim, changed, ACCOUNT_SPEC, day(REPORTING_DATE)).select(*ACCOUNT_DIM_COLUMNS)


# -- reads --------------------------------------------------------------------------------

def as_of_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension as of the reporting date, closing dates being the last valid day."""
    dim = account_versions(snapshots(spark, data_dir))
    return scd2.as_of(dim, ACCOUNT_SPEC, REPORTING_DATE).select(*ACCOUNT_DIM_COLUMNS)


def as_of_read_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension the day before the reporting load under the strict end test."""
    dim = account_versions(snapshots(spark, data_dir))
    eve = day(REPORTING_DATE) - dt.timedelta(days=1)
    return scd2.as_of(dim, ACCOUNT_SPEC, eve, end="exclusive").select(*ACCOUNT_DIM_COLUMNS)


def active_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rows of the stored history, exactly as stored."""
    return scd2.active(table(spark, data_dir, "account_history"), HISTORY_SPEC).select(*HISTORY_COLUMNS)


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """One newest valid version per account of the stored (possibly damaged) history."""
    history = table(spark, data_dir, "account_history")
    return scd2.as_of(history, HISTORY_SPEC, HISTORY_READ_DATE).select(*HISTORY_COLUMNS)


def retention_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move versions closed before the cutoff to an archive; returns the archived rows.

    The history is kept as a replaceable table; the job runs twice to show that
    a rerun with the same cutoff moves nothing more.
    """
    run = new_run_dir(spark, "scd2-retention")
    history = VersionedTable(spark, f"{run}/history")
    history.commit(table(spark, data_dir, "account_history"), "initial")
    archive = PartitionedAppendTable(spark, f"{run}/archive", "retention_run")
    for _ in range(2):
        retain_history(history, archive, HISTORY_SPEC, RETENTION_CUTOFF)
    return archive.read().select(*HISTORY_COLUMNS)


# -- joins and reports --------------------------------------------------------------------

def fact_join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting with the segment of its account's version valid on the reporting date."""
    dim = account_versions(snapshots(spark, data_dir))
    read = scd2.as_of(dim, ACCOUNT_SPEC, REPORTING_DATE).select("account_id", "segment",
                                                                 F.lit(True).alias("_matched"))
    postings = table(spark, data_dir, "postings").select("posting_id", "source_seq", "account_id", "amount")
    out = salted_join(postings, read, ["account_id"], salt_plan(postings), "left",
                      salt_by=["posting_id", "source_seq"])
    return out.select("posting_id", "source_seq", "account_id", "amount", "segment",
                      F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting with the account version valid on its own value date."""
    dim = account_versions(snapshots(spark, data_dir)).select(
        "account_id", "segment", "effective_from", "effective_to")
    postings = table(spark, data_dir, "postings").select(
        "posting_id", "source_seq", "account_id", "value_date", "amount")
    out = join_time_sliced(postings, dim, ACCOUNT_SPEC, "value_date", "left", dim_prefix="_v_", tasks=salt_plan(postings))
    return out.select("posting_id", "source_seq", "account_id", "value_date", "amount",
                      F.col("_v_segment").alias("segment"), F.col("_v_effective_from").alias("version_from"))


def amount_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted amounts by the segment each account held on the value date; unmatched as UNKNOWN."""
    dim = account_versions(snapshots(spark, data_dir)).select(
        "account_id", "segment", "effective_from", "effective_to")
    postings = latest_version(table(spark, data_dir, "postings")).select(
        "posting_id", "account_id", "value_date", "amount")
    # the salt plan only spreads work, so it is sized on the raw feed (one column scan)
    joined = join_point_in_time(postings, dim, ACCOUNT_SPEC, "value_date", "left", dim_prefix="_v_",
                                salt_plan=salt_plan(table(spark, data_dir, "postings")), salt_by=["posting_id"])
    seg = F.when(F.col("_v_effective_from").isNull(), F.lit("UNKNOWN")).otherwise(F.col("_v_segment"))
    return (joined.groupBy(seg.alias("segment"))
            .agg(F.count(F.lit(1)).alias("postings"), F.sum("amount").cast("decimal(28,2)").alias("amount")))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by segment on the first load date against the last."""
    dim = account_versions(snapshots(spark, data_dir))
    a = scd2.as_of(dim, ACCOUNT_SPEC, MIGRATION_FROM).select(
        "account_id", F.col("segment").alias("from_segment"), F.lit(True).alias("from_present"))
    b = scd2.as_of(dim, ACCOUNT_SPEC, MIGRATION_TO).select(
        "account_id", F.col("segment").alias("to_segment"), F.lit(True).alias("to_present"))
    both = a.join(b, "account_id", "full")
    return (both.groupBy("from_segment", F.coalesce("from_present", F.lit(False)).alias("from_present"),
                         "to_segment", F.coalesce("to_present", F.lit(False)).alias("to_present"))
            .agg(F.count(F.lit(1)).alias("accounts"))
            .select("from_segment", "from_present", "to_segment", "to_present", "accounts"))


def untracked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose name or city changed between loads while the segment did not."""
    rows = snapshots(spark, data_dir)
    dim = account_versions(snapshots(spark, data_dir)).select(
        "account_id", F.col("segment").alias("_v_segment"), F.col("account_name").alias("old_name"),
        F.col("city").alias("old_city"), "effective_from", "effective_to")
    src = scd2.latest_per_key(rows.filter(F.col("account_id").isNotNull()),
                              ["snapshot_date", "account_id"], extract_order())
    src = src.select("snapshot_date", "account_id", "segment",
                     F.col("account_name").alias("new_name"), F.col("city").alias("new_city"),
                     F.date_sub("snapshot_date", 1).alias("_eve"))
    # the version active just before a load is the one valid on the eve of its date
    joined = join_point_in_time(src, dim, ACCOUNT_SPEC, "_eve", "inner")
    differs = ~F.col("new_name").eqNullSafe(F.col("old_name")) | ~F.col("new_city").eqNullSafe(F.col("old_city"))
    same_segment = F.col("segment").eqNullSafe(F.col("_v_segment"))
    return (joined.filter(same_segment & differs)
            .select("snapshot_date", "account_id", "old_name", "new_name", "old_city", "new_city"))


def versions_started(dim: DataFrame) -> DataFrame:
    """Per load date: keys with their first version (``new_keys``) and with a later one (``changed_keys``)."""
    first = F.min("effective_from").over(Window.partitionBy("account_id"))
    return (dim.select(F.col("effective_from").alias(SNAPSHOT_DATE), (F.col("effective_from") == first).alias("_new"))
            .groupBy(SNAPSHOT_DATE).agg(F.count_if("_new").alias("new_keys"),
                                        F.count_if(~F.col("_new")).alias("changed_keys")))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract date: rows in, NULL keys, surplus rows, new, changed, unchanged, missing keys, active after.

    Derived from the dimension and the extracts: a key is new at its first
    version, changed at each later version start, and active after a load
    once it has a version starting on or before that date.
    """
    rows = snapshots(spark, data_dir)
    per_date = rows.groupBy(SNAPSHOT_DATE).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("account_id").isNull()).alias("null_key_rows"),
        F.count_distinct("account_id").alias("_keys"))
    out = (per_date.join(versions_started(account_versions(rows)), SNAPSHOT_DATE, "left")
           .fillna(0, ["new_keys", "changed_keys"]))
    w = Window.orderBy(SNAPSHOT_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("active_after", F.sum("new_keys").over(w))
    out = (out.withColumn("surplus_rows", F.col("rows_in") - F.col("null_key_rows") - F.col("_keys"))
           .withColumn("unchanged_keys", F.col("_keys") - F.col("new_keys") - F.col("changed_keys"))
           .withColumn("missing_keys", F.col("active_after") - F.col("_keys")))
    return out.select(SNAPSHOT_DATE, *[F.col(c).cast("bigint").alias(c) for c in (
        "rows_in", "null_key_rows", "surplus_rows", "new_keys", "changed_keys", "unchanged_keys",
        "missing_keys", "active_after")])


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both hash encodings of the tracked segment of every extract row."""
    return snapshots(spark, data_dir).select(
        "snapshot_date", "account_id", "extracted_at", "segment",
        row_hash(["segment"], SAFE).alias("hash_safe"), row_hash(["segment"], PLAIN).alias("hash_plain"))


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated keys per extract date, before loading."""
    return validate_keys(snapshots(spark, data_dir), [SNAPSHOT_DATE], ["account_id"])


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubly active keys, overlaps, gaps, inverted intervals, flag mismatches and repeats in the history."""
    return validate_history(table(spark, data_dir, "account_history"), HISTORY_SPEC)


def repair_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored account history repaired into one unbroken timeline per account, with the rows it changed marked."""
    run = new_run_dir(spark, "scd2-history-repair")
    history = VersionedTable(spark, f"{run}/history")
    history.commit(table(spark, data_dir, "account_history"), "stored")
    repair_stored_history(history, VersionedTable(spark, f"{run}/audit"), HISTORY_SPEC, "repair")
    return history.read().select(*HISTORY_COLUMNS, "repaired")


def write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each load style writes per extract date, to choose the style by churn.

    A merge load rewrites the whole dimension (every version started so far),
    an insert-only load appends one closure and one new version per changed
    key and one version per new key, and a snapshot rebuild rewrites every
    active row. Derived from the extracts in one pass.
    """
    rows = snapshots(spark, data_dir)
    starts = versions_started(account_versions(rows))
    dates = rows.select(SNAPSHOT_DATE).distinct()
    w = Window.orderBy(SNAPSHOT_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (dates.join(starts, SNAPSHOT_DATE, "left").fillna(0, ["new_keys", "changed_keys"])
           .withColumn("merge_rows_written", F.sum(F.col("new_keys") + F.col("changed_keys")).over(w))
           .withColumn("insert_only_rows_written", F.col("new_keys") + 2 * F.col("changed_keys"))
           .withColumn("snapshot_rows_written", F.sum("new_keys").over(w)))
    return out.select(SNAPSHOT_DATE, *[F.col(c).cast("bigint").alias(c) for c in (
        "new_keys", "changed_keys", "merge_rows_written", "insert_only_rows_written", "snapshot_rows_written")])
