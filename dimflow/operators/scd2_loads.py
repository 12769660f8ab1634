"""Stored type 2 loads: merge, insert-only log and active snapshot.

Each loader owns a folder. Loads are applied one load date at a time, in
ascending order. Every load is computed as one DataFrame and written in a
single commit (staged, then renamed into place, see
:mod:`dimflow.sources.tables`), so

* a stop between loads leaves the last committed state readable, and the next
  run resumes at the first load date not committed;
* repeating an already applied load date changes nothing;
* a load dated before the last applied one is refused.

The staged write also materializes the change set before the target changes,
so a lazily re-evaluated change set can never see its own result.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.operators.dedup import latest_per_key
from dimflow.operators.scd2 import (
    ACTIVE,
    OPEN_END,
    LoadRefused,
    Scd2Spec,
    split_expired,
    insert_only_rows,
    insert_only_rows_one_shuffle,
    merge_step,
    merge_step_one_shuffle,
    multi_active_keys,
    open_versions,
    rebuild_active,
    repair_history,
    resolve_extract,
)
from dimflow.session import data_files
from dimflow.sources.tables import (
    MAX_SNAPSHOT_FILES,
    PartitionedAppendTable,
    SplitTable,
    VersionedTable,
    overwrite_partitions,
)

Extract = tuple[dt.date, DataFrame]


def extracts_by_date(rows: DataFrame, date_col: str) -> list[Extract]:
    """Split a table of extracts into one extract per distinct date, ascending.

    Only the distinct dates reach the driver; each extract stays a lazy filter
    that Spark pushes down to the scan.
    """
    dates = sorted(r[0] for r in rows.select(date_col).distinct().collect())
    return [(d, rows.filter(F.col(date_col) == F.lit(d))) for d in dates]


def iso_date(d: dt.date | str) -> str:
    return d.isoformat() if isinstance(d, dt.date) else d


class _Loader:
    def __init__(self, spark: SparkSession, root: str, spec: Scd2Spec, order_by: Sequence[Column]):
        self.spark, self.root, self.spec, self.order_by = spark, root.rstrip("/"), spec, list(order_by)
        self.quarantine_path = f"{self.root}/quarantine"

    def _quarantine(self, extracts: Sequence[Extract]) -> None:
        """Set aside the rows with a NULL key of the given extracts, in one write."""
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in self.spec.keys])
        parts = [e.filter(null_key).withColumn("_load_date", F.lit(iso_date(d))) for d, e in extracts]
        if not parts:
            return
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        # by load date, so that a load repeated after a stop replaces its own rows
        overwrite_partitions(rows.withColumn("_reason", F.lit("null_key")), f"{self.quarantine_path}/null_keys",
                             ["_load_date"])

    def _resolve(self, load_date: dt.date | str, extract: DataFrame, quarantine: bool = True) -> DataFrame:
        """One row per key; rows with a NULL key are set aside in the quarantine folder."""
        if quarantine:
            self._quarantine([(load_date, extract)])
        return resolve_extract(extract, self.spec, self.order_by)[0]

    def _check_order(self, label: str, applied: Sequence[str], correction: bool = False) -> bool:
        """Whether to apply the load: an applied date is skipped (unless corrected), a new
        date before the last applied one is refused."""
        last = max(applied) if applied else None
        if correction:
            if last is not None and label < last:
                raise LoadRefused(f"a correction for {label} comes after the later load {last}")
            return True
        if label in applied:
            return False
        if last is not None and label < last:
            raise LoadRefused(f"load date {label} is before the last applied load {last}")
        return True

    def applied_labels(self) -> list[str]:
        raise NotImplementedError

    def load_all(self, extracts: Iterable[Extract], keep_versions: int | None = 2) -> list[str]:
        """Apply extracts in date order, skipping dates already applied; returns the dates applied.

        The NULL-key rows of all pending extracts are quarantined in one write
        before the first load. Whole-table versions written by this run are
        pruned down to the newest ``keep_versions`` (None keeps all of them).
        """
        extracts = sorted(extracts, key=lambda e: e[0])
        done = set(self.applied_labels())
        self._quarantine([e for e in extracts if iso_date(e[0]) not in done])
        applied = []
        for load_date, extract in extracts:
            if self.apply(load_date, extract, quarantine=False):
                applied.append(iso_date(load_date))
                self._prune(keep_versions)
        return applied

    def _prune(self, keep: int | None) -> None:
        table = getattr(self, "table", None)
        if keep is not None and isinstance(table, VersionedTable):
            table.prune(keep)

    def apply(self, load_date, extract, correction: bool = False, quarantine: bool = True) -> bool:
        raise NotImplementedError


class MergeLoader(_Loader):
    """A merged dimension: changed versions are closed in place, new ones appended.

    ``initial`` is the starting dimension when nothing is committed yet (an
    existing history); keys with several distinct active rows in it are
    quarantined with their reason, kept unchanged and never loaded.
    """

    def __init__(self, spark: SparkSession, root: str, spec: Scd2Spec, order_by: Sequence[Column],
                 initial: DataFrame | None = None):
        super().__init__(spark, root, spec, order_by)
        self.table = VersionedTable(spark, f"{self.root}/dimension")
        self.initial = initial
        self.damaged_keys_path = f"{self.quarantine_path}/damaged_keys"
        if initial is not None and not self.table.versions():
            fs = self.table.fs
            if not fs.exists(self.damaged_keys_path):
                (multi_active_keys(initial, spec).withColumn("reason", F.lit("two_active"))
                 .write.parquet(self.damaged_keys_path))

    @staticmethod
    def empty(source: DataFrame, spec: Scd2Spec) -> DataFrame:
        """A dimension without versions, with the columns that loads of ``source`` give it."""
        return open_versions(source.limit(0), spec, OPEN_END)

    def current(self) -> DataFrame | None:
        dim = self.table.read()
        return dim if dim is not None else self.initial

    def damaged_keys(self) -> DataFrame | None:
        if self.initial is None:
            return None
        return self.spark.read.parquet(self.damaged_keys_path)

    def applied_labels(self) -> list[str]:
        return self.table.labels()

    def apply(self, load_date, extract: DataFrame, correction: bool = False, quarantine: bool = True) -> bool:
        """Apply one load; ``correction`` replaces the versions of the last load date instead."""
        label, last = iso_date(load_date), self.table.last_label()
        if not self._check_order(label, self.table.labels(), correction):
            return False
        src = self._resolve(load_date, extract, quarantine)
        damaged = self.damaged_keys()
        quarantined = damaged.select(*self.spec.keys) if damaged is not None else None
        same_day = correction and last == label
        dim = self.current()
        if dim is not None and not same_day:
            # keys with several active rows are exactly the quarantined ones, held by the window
            nxt = merge_step_one_shuffle(dim, src, self.spec, load_date, skip_multi_active=quarantined is not None)
        else:
            nxt = merge_step(dim, src, self.spec, load_date, same_day=same_day, quarantined=quarantined)
        self.table.commit(nxt, label)
        return True


class TwoPartLoader(_Loader):
    """A merged dimension whose closed versions are never read or written again by a load.

    Active versions are one part of the table, replaced by each load. Closed
    ones are the other, to which a load adds those it closes. So the cost of a
    load follows the active keys, not the length of the history. The result is
    that of :class:`MergeLoader`, which also takes corrections of a loaded day
    and starts from a damaged history.
    """

    def __init__(self, spark: SparkSession, root: str, spec: Scd2Spec, order_by: Sequence[Column]):
        super().__init__(spark, root, spec, order_by)
        self.table = SplitTable(spark, f"{self.root}/dimension", spec.active_col, ACTIVE)

    def current(self) -> DataFrame | None:
        return self.table.read()

    def applied_labels(self) -> list[str]:
        return self.table.labels()

    def apply(self, load_date, extract: DataFrame, correction: bool = False, quarantine: bool = True) -> bool:
        label = iso_date(load_date)
        if correction:
            raise LoadRefused("closed versions are never rewritten; a corrected day needs a merge loader")
        if not self._check_order(label, self.table.labels()):
            return False
        src = self._resolve(load_date, extract, quarantine)
        active = self.table.read_replaced()
        if active is None:
            nxt = merge_step(None, src, self.spec, load_date)
        else:
            nxt = merge_step_one_shuffle(active, src, self.spec, load_date)
        self.table.commit(nxt, label)
        return True


class InsertOnlyLoader(_Loader):
    """An append-only history log: each load appends closures and new versions with its load_seq.

    No load rewrites a row. Load ``k`` is one partition ``load_seq=k`` of the
    log, published by a single rename together with its load date.

    :meth:`compact` replaces the rows of all loads so far by those that later
    loads have not superseded. A load then reads the current versions of this
    base and the rows appended since, but no closed version.
    """

    CURRENT = "_is_current"

    def __init__(self, spark: SparkSession, root: str, spec: Scd2Spec, order_by: Sequence[Column]):
        super().__init__(spark, root, spec, order_by)
        self.seq = spec.seq_col or "load_seq"
        self.table = PartitionedAppendTable(spark, f"{self.root}/log", self.seq)
        self.base = VersionedTable(spark, f"{self.root}/base")

    def applied(self) -> dict[int, str]:
        return {int(k): v for k, v in self.table.units().items()}

    def read(self, only_current: bool = False) -> DataFrame | None:
        """The log; with ``only_current`` without the base's closed versions, which no load needs."""
        if not self.table.unit_values():
            return None
        log = self.table.read()
        log = log.withColumn(self.seq, F.col(self.seq).cast("bigint"))
        base = self.base.read()
        if base is None:
            return log
        if only_current:
            base = base.filter(self.CURRENT)
        return base.drop(self.CURRENT).unionByName(log.filter(F.col(self.seq) > int(self.base.last_label())), True)

    def compact(self) -> None:
        """Drop the rows that later loads superseded: each version keeps its row with the highest load_seq.

        The result replaces the log of all loads so far in one commit, from a
        staged copy. The dropped rows' files are deleted if this object wrote
        them. Compacting a compacted log changes nothing.
        """
        last = max(self.applied(), default=0)
        if not last or self.base.last_label() == str(last):
            return
        of_key = Window.partitionBy(*self.spec.keys)
        order = F.struct(self.seq, self.spec.from_col)
        # by key first, so that the rows are shuffled once for both
        marked = self.read().withColumn(self.CURRENT, order == F.max(order).over(of_key))
        kept = latest_per_key(marked, [*self.spec.keys, self.spec.from_col], [F.col(self.seq).desc()])
        self.base.commit(kept, str(last), partition_by=[self.CURRENT])
        self.base.prune(1)
        for seq in range(1, last + 1):
            self.table.drop_rows(str(seq))

    def applied_labels(self) -> list[str]:
        return list(self.applied().values())

    def apply(self, load_date, extract: DataFrame, correction: bool = False, quarantine: bool = True) -> bool:
        applied = self.applied()
        label = iso_date(load_date)
        if correction:
            raise LoadRefused("an insert-only log never rewrites a load; append a later one")
        if not self._check_order(label, list(applied.values())):
            return False
        load_seq = max(applied) + 1 if applied else 1
        src = self._resolve(load_date, extract, quarantine)
        log = self.read(only_current=True)
        if log is None:
            rows = insert_only_rows(None, src, self.spec, load_date, load_seq)
        else:
            rows = insert_only_rows_one_shuffle(log, src, self.spec, load_date, load_seq)
        staging = self.table.stage(rows)
        self.table.commit_unit(staging, str(load_seq), label)
        self.table.discard(staging)
        return True


class SnapshotLoader(_Loader):
    """The active-version reporting snapshot, rebuilt and replaced after each load.

    A replacement is written to a staging folder with at most
    ``max_files`` files and renamed into place; the previous snapshot stays
    readable until then and after any failure.
    """

    def __init__(self, spark: SparkSession, root: str, spec: Scd2Spec, order_by: Sequence[Column],
                 max_files: int = MAX_SNAPSHOT_FILES):
        super().__init__(spark, root, spec, order_by)
        self.table = VersionedTable(spark, f"{self.root}/snapshot")
        self.max_files = max_files

    def current(self) -> DataFrame | None:
        return self.table.read()

    def applied_labels(self) -> list[str]:
        return self.table.labels()

    def apply(self, load_date, extract: DataFrame, correction: bool = False, quarantine: bool = True) -> bool:
        label = iso_date(load_date)
        if correction:
            raise LoadRefused("the snapshot is rebuilt from loads; correct the dimension instead")
        if not self._check_order(label, self.table.labels()):
            return False
        src = self._resolve(load_date, extract, quarantine)
        nxt = rebuild_active(self.current(), src, self.spec, load_date)
        self.table.commit(nxt, label, max_files=self.max_files)
        return True


@dataclass
class LoadCost:
    """What a load did to the files below its folder: sizes by path before and after it, and its seconds."""

    before: dict[str, int]
    after: dict[str, int]
    seconds: float

    @property
    def written(self) -> list[int]:
        """Sizes of the files written. Staged files are renamed, never copied, so these are all there were."""
        return [size for path, size in self.after.items() if path not in self.before]


def apply_measured(loader: _Loader, load_date: dt.date | str, extract: DataFrame) -> LoadCost | None:
    """Apply a load and measure it; None if its date was applied before."""
    if iso_date(load_date) in loader.applied_labels():
        return None
    fresh = not loader.table.fs.exists(loader.root)
    before = {} if fresh else dict(data_files(loader.spark, loader.root))
    start = time.monotonic()
    loader.apply(load_date, extract)
    seconds = time.monotonic() - start
    return LoadCost(before, dict(data_files(loader.spark, loader.root)), seconds)


def repair_stored_history(history: VersionedTable, audit: VersionedTable, spec: Scd2Spec, label: str) -> None:
    """Replace a damaged history by its repaired form (see :func:`dimflow.operators.scd2.repair_history`).

    The stored form of every row that this changes or drops is kept in
    ``audit`` first. Both are commits named ``label``, so a repair that was
    stopped goes on where it was and a repeated one changes nothing.
    """
    if label in history.labels():
        return
    stored = history.read().drop("repaired")  # the mark of an earlier repair
    repaired = repair_history(stored, spec)
    if label not in audit.labels():
        audit.commit(stored.dropDuplicates().exceptAll(repaired.drop("repaired")), label)
    history.commit(repaired, label)


def retain_history(history: VersionedTable, archive: PartitionedAppendTable, spec: Scd2Spec,
                   cutoff: dt.date | str) -> None:
    """Move versions closed before ``cutoff`` from ``history`` into ``archive``.

    The archived rows of history version ``n`` are appended as archive unit
    ``<cutoff>_v<n>`` first; the history is then replaced by a staged copy
    without them. A stop between the two steps is safe: the rerun finds the
    unit already published, skips the append and only replaces the history. A
    rerun after success finds nothing to move and appends an empty unit.
    """
    versions = history.versions()
    if not versions:
        return
    seq = versions[-1][0]
    unit = f"{iso_date(cutoff)}_v{seq:06d}"
    current = history.read()
    archived, kept = split_expired(current, spec, cutoff)
    if unit not in archive.unit_values():
        staging = archive.stage(archived.withColumn(archive.column, F.lit(unit)))
        archive.commit_unit(staging, unit)
        archive.discard(staging)
    history.commit(kept, f"retention-{unit}")
