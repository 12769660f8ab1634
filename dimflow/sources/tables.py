"""Reading and writing tables: staged replacement, appends with a commit record,
partition overwrites.

Everything here works on plain Parquet folders, with the format as a
parameter where a catalog table is possible. Parquet has no atomic commit, so
every replacement is written completely to a staging folder first and only
then renamed into place; a failed write leaves the previous state readable and
the load can be repeated. One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.session import FileSystem, data_files

MAX_SNAPSHOT_FILES = 200
SCHEMA_FILE = "_schema.json"


def _stored_schema(fs: FileSystem, folder: str) -> T.StructType | None:
    path = f"{folder}/{SCHEMA_FILE}"
    return T.StructType.fromJson(json.loads(fs.read_text(path))) if fs.exists(path) else None


def read_table(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table by path (contains '/' or ':') or by catalog name."""
    if "/" in source or ":" in source:
        return spark.read.format(fmt).load(source)
    return spark.table(source)


def cap_files(df: DataFrame, max_files: int | None) -> DataFrame:
    """Limit the number of output files without a shuffle (coalesce never adds partitions)."""
    if max_files is None:
        return df
    return df.coalesce(max_files)


@contextmanager
def materialize(df: DataFrame, staged_path: str | None = None,
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Compute a reused result once and release it afterwards.

    With ``staged_path`` the result is written there and read back: the
    lineage is cut and the copy survives the loss of executors and later
    changes to the tables it was computed from (use a shared folder). Without
    it the result is persisted for the block and unpersisted after.
    """
    if staged_path is not None:
        df.write.mode("errorifexists").parquet(staged_path)
        yield df.sparkSession.read.parquet(staged_path)
        return
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def append(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append rows to a table by path or catalog name."""
    if "/" in target or ":" in target:
        df.write.format(fmt).mode("append").save(target)
    else:
        df.write.format(fmt).mode("append").saveAsTable(target)


def _label_safe(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9._-]+", label):
        raise ValueError(f"label {label!r} must be letters, digits, '.', '_' or '-'")
    return label


class VersionedTable:
    """A table replaced as a whole by each commit.

    Version ``n`` lives in ``<root>/v<n:06d>__<label>``. A commit writes the new
    state to ``<root>/_staging-<id>`` and renames it to the next version: the
    rename is the commit, so readers see either the old or the new state, and a
    failed write never touches the previous version. Labels (load dates) let a
    restarted job resume after the last committed one.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt
        self.fs = FileSystem(spark, self.root)
        self._listed: list[tuple[int, str, str]] | None = None
        self._schemas: dict[str, T.StructType | None] = {}
        self._made: set[str] = set()
        self._marked: set[str] | None = None

    def versions(self, refresh: bool = False) -> list[tuple[int, str, str]]:
        """Committed versions (number, label, folder), oldest first.

        The listing is kept between calls (one writer per table) and extended
        by this object's own commits; ``refresh`` lists the folder again.
        """
        if self._listed is None or refresh:
            out = []
            for name, is_dir, _ in self.fs.list_dir(self.root):
                m = re.fullmatch(r"v(\d{6})__(.+)", name)
                if is_dir and m:
                    out.append((int(m.group(1)), m.group(2), f"{self.root}/{name}"))
            self._listed = sorted(out)
        return list(self._listed)

    def labels(self) -> list[str]:
        """Labels of every commit, including versions pruned since (kept as marker files)."""
        kept = {label for _, label, _ in self.versions()}
        if self._marked is None:
            self._marked = {name for name, is_dir, _ in self.fs.list_dir(f"{self.root}/_labels")
                            if not is_dir and not name.endswith(".tmp")}
        return sorted(kept | self._marked)

    def prune(self, keep: int = 2) -> None:
        """Delete versions this object committed, except the newest ``keep`` of all versions.

        Versions from earlier runs are never touched; labels stay recorded, so
        pruned load dates still count as applied.
        """
        versions = self.versions()
        for _, _, folder in versions[:-keep] if keep else versions:
            if folder in self._made:
                self.fs.delete(folder)
                self._made.discard(folder)
        self._listed = [v for v in versions if self.fs.exists(v[2])]

    def last_label(self) -> str | None:
        v = self.versions()
        return v[-1][1] if v else None

    def read(self, label: str | None = None) -> DataFrame | None:
        """The newest version, or the newest one with ``label``; None while empty."""
        chosen = [v for v in self.versions() if label is None or v[1] == label]
        if not chosen:
            return None
        folder = chosen[-1][2]
        schema = self._schemas.get(folder) or _stored_schema(self.fs, folder)
        self._schemas[folder] = schema
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(folder)

    def commit(self, df: DataFrame, label: str, max_files: int | None = None, partition_by: Sequence[str] = ()) -> str:
        versions = self.versions()
        seq = versions[-1][0] + 1 if versions else 1
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        (cap_files(df, max_files).write.format(self.fmt).partitionBy(*partition_by).mode("errorifexists").save(staging))
        # the schema travels with the version, so a version without rows stays readable
        self.fs.write_text(f"{staging}/{SCHEMA_FILE}", df.schema.json())
        final = f"{self.root}/v{seq:06d}__{_label_safe(label)}"
        self.fs.rename(staging, final)
        self._schemas[final] = df.schema
        self._listed = sorted(self.versions() + [(seq, label, final)])
        self._made.add(final)
        self.fs.write_text(f"{self.root}/_labels/{_label_safe(label)}", str(seq))
        self.labels()
        self._marked.add(label)
        return final


class SplitTable(VersionedTable):
    """A table with a part that each commit replaces and a part that commits only add to.

    Rows whose ``column`` is ``replaced`` form the first part. A commit writes
    one version folder with the new first part and the added rows, partitioned
    by that column, so one rename publishes both. The table is the first part
    of the newest version and what all versions added. Added files are never
    written again.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, replaced: str):
        super().__init__(spark, root)
        self.column, self.replaced = column, replaced

    def commit(self, df: DataFrame, label: str, max_files: int | None = None, partition_by: Sequence[str] = ()) -> str:
        return super().commit(df, label, max_files, [self.column, *partition_by])

    def _part(self, folders: Sequence[str], schema: T.StructType, value: str) -> DataFrame:
        """Rows with one value of the column in these version folders."""
        name = f"{self.column}={escape_partition_value(self.spark, value)}"
        held = [f"{folder}/{name}" for folder in folders if self.fs.exists(f"{folder}/{name}")]
        stored = T.StructType([f for f in schema if f.name != self.column])
        rows = self.spark.read.schema(stored).parquet(*held) if held else self.spark.createDataFrame([], stored)
        return rows.withColumn(self.column, F.lit(value)).select(*schema.names)

    def read_replaced(self) -> DataFrame | None:
        """The part that the next commit replaces; None while the table is empty."""
        versions = self.versions()
        if not versions:
            return None
        return self._part([versions[-1][2]], _stored_schema(self.fs, versions[-1][2]), self.replaced)

    def read(self, label: str | None = None) -> DataFrame | None:
        """Both parts, as they are now or as the newest commit with ``label`` left them."""
        versions = self.versions()
        while versions and label is not None and versions[-1][1] != label:
            versions.pop()
        if not versions:
            return None
        folders = [folder for _, _, folder in versions]
        schema = _stored_schema(self.fs, folders[-1])
        prefix = f"{self.column}="
        values = {unescape_partition_value(self.spark, name[len(prefix):]) for folder in folders
                  for name, is_dir, _ in self.fs.list_dir(folder) if is_dir and name.startswith(prefix)}
        rows = self._part(folders[-1:], schema, self.replaced)
        for value in sorted(values - {self.replaced}):
            rows = rows.unionByName(self._part(folders, schema, value))
        return rows

    def stored_bytes(self) -> int:
        """Size of the data files that hold the table as it is now."""
        versions = self.versions()
        if not versions:
            return 0
        part = f"/{self.column}={escape_partition_value(self.spark, self.replaced)}/"
        newest = f"/{versions[-1][2].rpartition('/')[2]}{part}"
        return sum(size for path, size in data_files(self.spark, self.root) if part not in path or newest in path)

    def prune(self, keep: int = 2) -> None:
        """Delete replaced parts that this object committed, but for those of the newest ``keep`` versions."""
        name = f"{self.column}={escape_partition_value(self.spark, self.replaced)}"
        for _, _, folder in self.versions()[:-keep] if keep else self.versions():
            if folder in self._made:
                self.fs.delete(f"{folder}/{name}")
                self._made.discard(folder)


class CommitLog:
    """Names of committed units (micro-batches, runs) kept as marker files.

    Markers live in ``<root>/_commits``; names starting with '_' are never read
    as data by Spark. Units committed in one step share a marker that lists them.
    """

    TOGETHER = "together~"  # no label can hold a '~'

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.dir = f"{self.root}/_commits"
        self.fs = FileSystem(spark, self.root)
        self._shared: dict[str, dict] = {}

    def _shared_markers(self, names: Sequence[str]) -> list[dict]:
        """The content of the markers of several units; each is read once."""
        found = [name for name in names if name.startswith(self.TOGETHER)]
        for name in found:
            if name not in self._shared:
                self._shared[name] = json.loads(self.fs.read_text(f"{self.dir}/{name}"))
        return [self._shared[name] for name in found]

    def committed(self) -> set[str]:
        names = [name for name in self.fs.names(self.dir) if not name.endswith(".tmp")]
        return ({name for name in names if not name.startswith(self.TOGETHER)}
                .union(*(marker["units"] for marker in self._shared_markers(names))))

    def record(self, name: str, note: str = "") -> None:
        self.fs.write_text(f"{self.dir}/{_label_safe(name)}", note)

    def record_together(self, units: Sequence[str], note: str = "") -> None:
        """Record units that one step committed: all at once, by one marker."""
        if len(units) == 1:
            self.record(units[0], note)
        elif units:
            text = json.dumps({"units": [_label_safe(unit) for unit in units], "note": note})
            self.fs.write_text(f"{self.dir}/{self.TOGETHER}{hashlib.sha256(text.encode()).hexdigest()}", text)

    def note(self, name: str) -> str:
        names = [n for n in self.fs.names(self.dir) if not n.endswith(".tmp")]
        if name not in names:
            for marker in self._shared_markers(names):
                if name in marker["units"]:
                    return marker["note"]
        return self.fs.read_text(f"{self.dir}/{name}")


class PartitionedAppendTable:
    """An append-only table whose unit of commit is one value of a partition column.

    A unit is staged in full, gets a ``_unit`` marker holding its label, and is
    renamed to ``<root>/<column>=<value>``. The rename is the commit: a unit is
    either absent or complete, never half visible, and the committed units and
    their labels are read back from the folders after a restart.
    """

    MARKER = "_unit"

    def __init__(self, spark: SparkSession, root: str, column: str, fmt: str = "parquet"):
        self.spark, self.root, self.column, self.fmt = spark, root.rstrip("/"), column, fmt
        self.fs = FileSystem(spark, self.root)
        self._made: set[str] = set()

    def _folder(self, value: str) -> str:
        return f"{self.column}={escape_partition_value(self.spark, value)}"

    def unit_path(self, value: str) -> str:
        return f"{self.root}/{self._folder(value)}"

    def unit_values(self) -> set[str]:
        """Committed unit values, from the folder names alone."""
        prefix = f"{self.column}="
        return {unescape_partition_value(self.spark, name[len(prefix):])
                for name, is_dir, _ in self.fs.list_dir(self.root) if is_dir and name.startswith(prefix)}

    def units(self) -> dict[str, str]:
        """Committed unit values and their labels (one small marker read per unit)."""
        prefix = f"{self.column}="
        out = {}
        for name, is_dir, _ in self.fs.list_dir(self.root):
            if is_dir and name.startswith(prefix):
                path = f"{self.root}/{name}/{self.MARKER}"
                value = unescape_partition_value(self.spark, name[len(prefix):])
                out[value] = self.fs.read_text(path) if self.fs.exists(path) else ""
        return out

    def stage(self, df: DataFrame, max_records_per_file: int | None = None,
              sub_partitions: Sequence[str] = (), rebalance: bool = True) -> str:
        """Write rows of any number of units to one staging folder, partitioned by the column
        (and by ``sub_partitions`` below it). ``rebalance`` False writes them without a shuffle."""
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        if not self.fs.exists(f"{self.root}/{SCHEMA_FILE}"):
            self.fs.write_text(f"{self.root}/{SCHEMA_FILE}", df.schema.json())
        out = rebalanced(df, [self.column, *sub_partitions]) if rebalance else df
        w = out.write.format(self.fmt) \
            .partitionBy(self.column, *sub_partitions).mode("errorifexists")
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", max_records_per_file)
        w.save(staging)
        return staging

    def commit_unit(self, staging: str, value: str, label: str = "") -> None:
        """Publish one unit from a staging folder; a unit without rows is published empty."""
        src = f"{staging}/{self._folder(value)}"
        if not self.fs.exists(src):
            self.fs.mkdirs(src)
        self.fs.write_text(f"{src}/{self.MARKER}", label or value)
        self.fs.rename(src, self.unit_path(value))
        self._made.add(value)

    def drop_rows(self, value: str) -> None:
        """Delete the rows of a unit, which still counts as committed; one that another run committed is kept."""
        if value in self._made:
            for name, _, _ in self.fs.list_dir(self.unit_path(value)):
                if name != self.MARKER:
                    self.fs.delete(f"{self.unit_path(value)}/{name}")

    def discard(self, staging: str) -> None:
        """Remove a staging folder this object wrote, once its units are published."""
        self.fs.delete(staging)

    def read(self, schema=None) -> DataFrame:
        """The table; without rows before the first unit, if ``schema`` is given."""
        reader = self.spark.read.format(self.fmt).option("basePath", self.root)
        if schema is not None and not self.fs.exists(self.root):
            return self.spark.createDataFrame([], schema)
        schema = schema or _stored_schema(self.fs, self.root)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.root)


class BatchTable:
    """An append-only table that takes in batches one at a time, while batches share data files.

    New batches are staged by one write, together with the list of their ids
    in order, and renamed to ``<root>/append_load=<n>``. None of them is visible yet:
    each is committed by a rename that raises the number in the name of the
    load's counter file. So a batch is either absent or complete, and a table
    of very many small batches still has few files. After a stop, the next
    append goes on with the first batch not committed. With ``one_by_one``
    False a single rename commits all batches of a load.
    """

    LOAD, BATCHES, COUNTER = "append_load", "_batches.json", "_committed-"

    def __init__(self, spark: SparkSession, root: str, column: str, partition_by: Sequence[str] = (),
                 one_by_one: bool = True):
        self.spark, self.root, self.column, self.partition_by = spark, root.rstrip("/"), column, list(partition_by)
        self.one_by_one = one_by_one
        self.fs = FileSystem(spark, self.root)

    def loads(self) -> list[tuple[str, list[str], int]]:
        """Folder, batches in order and number of committed batches of each load, oldest first."""
        out = []
        for name in sorted(name for name in self.fs.names(self.root) if name.startswith(f"{self.LOAD}=")):
            folder = f"{self.root}/{name}"
            count = max(int(n[len(self.COUNTER):]) for n in self.fs.names(folder) if n.startswith(self.COUNTER))
            out.append((folder, json.loads(self.fs.read_text(f"{folder}/{self.BATCHES}")), count))
        return out

    def committed(self) -> set[str]:
        return {batch for _, batches, count in self.loads() for batch in batches[:count]}

    def finish_stopped(self) -> None:
        """Commit the staged batches that are not committed yet, in order."""
        for folder, batches, count in self.loads():
            step = 1 if self.one_by_one else max(1, len(batches) - count)
            for done in range(count, len(batches), step):
                self.fs.rename(f"{folder}/{self.COUNTER}{done}", f"{folder}/{self.COUNTER}{done + step}")

    def append(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Append the batches of ``order`` that the table lacks, each by a commit of its own."""
        self.finish_stopped()
        done = self.committed()
        pending = [batch for batch in order if batch not in done]
        if not pending:
            return
        from dimflow.operators.joins import broadcast_if_small

        keys = self.spark.createDataFrame([(batch,) for batch in pending], f"{self.column} string")
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        write_partitioned(rows.join(broadcast_if_small(keys), self.column, "left_semi"), staging, self.partition_by)
        self.fs.write_text(f"{staging}/{self.BATCHES}", json.dumps(pending))
        self.fs.write_text(f"{staging}/{self.COUNTER}0", "")
        self.fs.rename(staging, f"{self.root}/{self.LOAD}={len(self.loads()) + 1:06d}")
        self.finish_stopped()

    def read(self, schema: T.StructType) -> DataFrame:
        """The rows of all committed batches."""
        loads = self.loads()
        if not loads:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.root)
        for folder, batches, count in loads:
            if count < len(batches):
                number = int(folder.rpartition("=")[2])
                rows = rows.filter((F.col(self.LOAD) != number) | F.col(self.column).isin(batches[:count]))
        return rows.select(*schema.names)


def rebalanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ask AQE to rebalance rows by the partition columns before a partitioned write.

    Small partitions are packed into few tasks (few files per folder) and
    large ones are split over several tasks, so no single task writes a whole
    big partition.
    """
    return df.hint("rebalance", *columns)


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return str(utils.escapePathName(value))


def unescape_partition_value(spark: SparkSession, name: str) -> str:
    """The partition value of a folder name that Spark wrote (it escapes single ASCII characters as '%XX')."""
    return unquote(name)


def overwrite_partitions(df: DataFrame, target: str, partition_by: Sequence[str],
                         fmt: str = "parquet", rebalance: bool = True) -> None:
    """Replace only the partitions present in ``df``; all others keep their files.

    The dynamic mode is set on the write itself, never left to the session, so a
    static default can never wipe the table. ``rebalance`` False keeps the
    input's own layout (for copies of already partitioned files).
    """
    out = rebalanced(df, partition_by) if rebalance else df
    (out.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(target))


def write_partitioned(df: DataFrame, target: str, partition_by: Sequence[str],
                      fmt: str = "parquet", max_records_per_file: int | None = None) -> None:
    w = rebalanced(df, partition_by).write.format(fmt).mode("errorifexists").partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.save(target)


def partition_values(spark: SparkSession, target: str, column: str) -> list[str]:
    """Partition values of a folder-partitioned table, from the folder names."""
    fs = FileSystem(spark, target)
    prefix = f"{column}="
    return sorted(name[len(prefix):] for name, is_dir, _ in fs.list_dir(target)
                  if is_dir and name.startswith(prefix))


def with_file_info(df: DataFrame) -> DataFrame:
    """Add the data file of each row (path and size) from the scan's metadata."""
    return df.select("*", F.col("_metadata.file_path").alias("_file_path"),
                     F.col("_metadata.file_size").alias("_file_size"))


def commit_label(text: str | None) -> str:
    """A commit label for any text, such as a batch id: the text itself where it is safe, else its hash."""
    safe = text is not None and re.fullmatch(r"[A-Za-z0-9._-]{1,100}", text)
    return f"unit-{text}" if safe else f"hash-{hashlib.sha256(repr(text).encode()).hexdigest()}"


class PartitionedTable:
    """A table in partitions of one column, any number of which are replaced in one step.

    New partitions are written once, next to the table, together with a list
    of what they replace, and are then renamed into place. A step that was
    stopped between two renames is finished by whoever reads or replaces next
    through this class, so no reader finds a partition missing. All other
    partitions keep their files. Replaced files that this object did not write
    are kept below ``_replaced``.
    """

    PLAN = "_plan.json"

    def __init__(self, spark: SparkSession, root: str, column: str, fmt: str = "parquet"):
        self.spark, self.root, self.column, self.fmt = spark, root.rstrip("/"), column, fmt
        self.fs = FileSystem(spark, self.root)
        self.log = CommitLog(spark, self.root)
        self._made: set[str] = set()

    def _stored(self) -> DataFrame | None:
        if not any(name.startswith(f"{self.column}=") for name, _, _ in self.fs.list_dir(self.root)):
            return None
        reader, schema = self.spark.read.format(self.fmt), _stored_schema(self.fs, self.root)
        return (reader if schema is None else reader.schema(schema)).load(self.root)

    def read(self) -> DataFrame | None:
        """The table; None while it has no partition."""
        self.finish_stopped()
        return self._stored()

    def replace(self, rows: DataFrame, emptied: Sequence[str] = (), labels: Sequence[str] = ()) -> None:
        """Replace the partitions that ``rows`` holds, and remove those of ``emptied`` that it doesn't.

        ``rows`` may be computed from the table itself: it is written in full
        before any partition changes. ``labels`` are recorded as committed.
        """
        self.finish_stopped()
        if self._stored() is None:
            self.fs.write_text(f"{self.root}/{SCHEMA_FILE}", rows.schema.json())
        staging = self.new_staging()
        write_partitioned(rows, staging, [self.column], self.fmt)
        self.publish(staging, emptied, labels)

    def changed_by(self, label: str) -> list[str]:
        """Values of the partitions that the step committed as ``label`` replaced or removed."""
        names = json.loads(self.log.note(label))
        return [unescape_partition_value(self.spark, name.partition("=")[2]) for name in names]

    def new_staging(self) -> str:
        """The path of a new folder for partitions to publish."""
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        self._made.add(staging)
        return staging

    def publish(self, staging: str, emptied: Sequence[str] = (), labels: Sequence[str] = ()) -> None:
        """Put the partitions written to ``staging`` in place of those of the table."""
        written = [name for name, _, _ in self.fs.list_dir(staging) if name.startswith(f"{self.column}=")]
        names = {f"{self.column}={escape_partition_value(self.spark, value)}" for value in emptied}
        self.fs.write_text(f"{staging}/{self.PLAN}", json.dumps(
            {"written": written, "emptied": sorted(names - set(written)), "labels": list(labels)}))
        self._follow_plan(staging)

    def finish_stopped(self) -> None:
        """Put in place what an earlier step had written and planned, but not yet moved in full."""
        for name, is_dir, _ in self.fs.list_dir(self.root):
            if is_dir and name.startswith("_staging-") and self.fs.exists(f"{self.root}/{name}/{self.PLAN}"):
                self._follow_plan(f"{self.root}/{name}")

    def _follow_plan(self, staging: str) -> None:
        plan = json.loads(self.fs.read_text(f"{staging}/{self.PLAN}"))
        replaced = f"{self.root}/_replaced/{staging.rpartition('-')[2]}"
        for name in plan["written"] + plan["emptied"]:
            new, current = f"{staging}/{name}", f"{self.root}/{name}"
            if name in plan["written"] and not self.fs.exists(new):
                continue  # moved before the stop
            if self.fs.exists(current):
                self.fs.rename(current, f"{replaced}/{name}")
                if current in self._made:
                    self.fs.delete(f"{replaced}/{name}")
            if name in plan["written"]:
                self.fs.rename(new, current)
                self._made.add(current)
        self.log.record_together(plan["labels"], json.dumps(plan["written"] + plan["emptied"]))
        self.fs.rename(f"{staging}/{self.PLAN}", f"{staging}/_done.json")
        if staging in self._made:
            self.fs.delete(staging)


class CurrentStateTable(PartitionedTable):
    """The current row of each business key, in partitions that a batch mostly leaves alone.

    ``part`` is the partition value of a row, such as its booking date: rows
    that arrive together should share few of them. :meth:`merge` folds rows
    into the table, keeping per key the row with the highest version, and
    rewrites only the partitions that hold one of the new rows or the stored
    row of one of their keys. These are found by a scan of keys alone, so a
    key may move to another partition. Merging rows again changes nothing.
    """

    PART = "state_part"

    def __init__(self, spark: SparkSession, root: str, key: str, version: str, part: F.Column, fmt: str = "parquet"):
        super().__init__(spark, root, self.PART, fmt)
        self.key, self.version, self.part = key, version, part

    def read(self, parts: Sequence[str] | None = None) -> DataFrame | None:
        """The table, or only these partitions of it; None before the first merge."""
        stored = super().read()
        if stored is not None and parts is not None:
            stored = stored.filter(F.col(self.PART).isin(list(parts)))
        return None if stored is None else stored.drop(self.PART)

    def merge(self, rows: DataFrame, *labels: str, one_per_key: bool = False) -> bool:
        """Fold ``rows`` into the table; False if all ``labels`` were committed before.

        Of rows with equal versions the new one stays. ``one_per_key`` says
        that no key repeats in ``rows``, which are then not ranked.
        """
        from dimflow.operators.dedup import latest_per_key

        self.finish_stopped()
        if {_label_safe(label) for label in labels} <= self.log.committed():
            return False
        part = F.coalesce(self.part.cast("string"), F.lit("none"))
        latest = rows if one_per_key else latest_per_key(rows, [self.key], [F.col(self.version).desc()])
        incoming = latest.withColumn(self.PART, part)
        stored = self._stored()
        if stored is None:
            self.replace(incoming, labels=labels)  # no partition can become empty, so none is looked for
            return True
        from dimflow.operators.joins import broadcast_if_small

        # Stored rows are matched with the keys and versions of the new ones, so that they aren't sorted by key.
        with materialize(incoming) as incoming:
            incoming.count()  # its size is then known, so that stored rows are not shuffled to meet a few new ones
            new = incoming.select(F.col(self.key).alias("_key"), F.col(self.version).alias("_version"))
            same_key = F.col(self.key).eqNullSafe(F.col("_key"))
            held = stored.select(self.key, self.version, self.PART)
            with materialize(held.join(broadcast_if_small(new), same_key)) as known:
                touched = [r[0] for r in incoming.select(self.PART).unionByName(known.select(self.PART))
                           .distinct().collect()]  # partition values only
                replaced = F.coalesce(F.col("_version") >= F.col(self.version), F.col(self.version).isNull())
                outdated = known.filter(~replaced).select("_key")
                merged = (stored.filter(F.col(self.PART).isin(touched))
                          .join(broadcast_if_small(new), same_key & replaced, "left_anti")
                          .unionByName(incoming.join(broadcast_if_small(outdated), same_key, "left_anti")))
                self.replace(merged, touched, labels)
        return True


GUARD_SCHEMA = ("partitions_target bigint, partitions_replaced bigint, min_ratio double, "
                "allowed boolean, reason string")


def guard_overwrite(spark: SparkSession, df: DataFrame, target: str, partition_by: str | None,
                    max_partition_share: float = 0.5, min_row_ratio: float = 0.5,
                    fmt: str = "parquet", write: bool = True) -> DataFrame:
    """Check a partition overwrite against the target, and write it only when it is safe.

    Refused: an unpartitioned target ('unpartitioned'); replacing more than
    ``max_partition_share`` of the target's partitions ('too_many_partitions');
    leaving a replaced partition with fewer than ``min_row_ratio`` of its rows
    ('shrinks_partition'). New partitions count in no rule. A refused
    overwrite touches no file. Returns one row: partitions_target,
    partitions_replaced, min_ratio, allowed, reason. Only per-partition counts
    are compared, and only their one-row summary reaches the driver.
    """
    values = partition_values(spark, target, partition_by) if partition_by else []
    if not values:
        return spark.createDataFrame([(0, 0, None, False, "unpartitioned")], GUARD_SCHEMA)
    old = spark.read.format(fmt).load(target).groupBy(partition_by).agg(F.count(F.lit(1)).alias("_old"))
    new = df.groupBy(partition_by).agg(F.count(F.lit(1)).alias("_new"))
    summary = new.join(old, partition_by).agg(
        F.count(F.lit(1)).alias("replaced"), F.min(F.col("_new") / F.col("_old")).alias("ratio")).collect()[0]
    replaced, ratio = int(summary["replaced"]), summary["ratio"]
    if replaced > len(values) * max_partition_share:
        reason = "too_many_partitions"
    elif ratio is not None and ratio < min_row_ratio:
        reason = "shrinks_partition"
    else:
        reason = "ok"
    allowed = reason == "ok"
    if allowed and write:
        overwrite_partitions(df, target, [partition_by], fmt)
    return spark.createDataFrame(
        [(len(values), replaced, float(ratio) if ratio is not None else None, allowed, reason)], GUARD_SCHEMA)


def merge_update(spark: SparkSession, target: str, updates: DataFrame, key: str, columns: Sequence[str],
                 partition_col: str, staging: str) -> None:
    """Update matched rows of a partitioned table (no inserts), rewriting only the partitions they live in.

    ``updates`` holds the key and ``_u_<column>`` values. The new content of the
    touched partitions is staged in full, then swapped in with a dynamic
    partition overwrite.
    """
    from dimflow.operators.joins import broadcast_if_small

    current = spark.read.parquet(target)
    touched = current.join(updates.select(key), key, "left_semi").select(partition_col).distinct()
    part = current.join(broadcast_if_small(touched), partition_col, "left_semi")
    merged = part.join(updates.withColumn(f"_u_{key}", F.col(key)), key, "left")
    for c in columns:
        merged = merged.withColumn(c, F.when(F.col(f"_u_{key}").isNotNull(), F.col(f"_u_{c}"))
                                   .otherwise(F.col(c)))
    merged = merged.select(*current.columns)
    write_partitioned(merged, staging, [partition_col])
    overwrite_partitions(spark.read.parquet(staging), target, [partition_col], rebalance=False)
