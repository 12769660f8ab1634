"""Session helpers: work folders and file-system calls through Hadoop.

Jobs that stage or keep tables need a shared folder every executor can reach.
It is taken from the session's ``spark.checkpoint.dir``. Only a local-mode
session without that setting falls back to a fresh temporary folder; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors and would not survive the loss of one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if unset in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return (sc.getCheckpointDir() or conf).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: dimflow needs a shared folder that all "
            "executors can reach to stage and keep tables")
    local = tempfile.mkdtemp(prefix="dimflow-checkpoint-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def data_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """(full path, bytes) of every data file below ``root`` (hidden '_'/'.' names skipped).

    Listed by Spark's file index, which lists large trees in parallel; only
    the paths and sizes come back to the driver.
    """
    rows = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length").collect())
    return [(r[0], int(r[1])) for r in rows]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/dimflow/{purpose}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to the Hadoop file system of a path: listing, renames, small files.

    Only metadata and small marker files pass through the driver here; data is
    always read and written by Spark tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path  # looked up once: each lookup is several calls
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._new_path(p)

    def qualify(self, p: str) -> str:
        """The fully qualified form of a path, as Spark reports file paths."""
        return str(self._fs.makeQualified(self._path(p)).toString())

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> None:
        if src.rpartition("/")[0] != dst.rpartition("/")[0]:
            parent = self._path(dst).getParent()
            if parent is not None:
                self._fs.mkdirs(parent)
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def rename_many(self, pairs: list[tuple[str, str]], threads: int = 16) -> None:
        """Rename many paths concurrently (metadata calls only; each pair as in :meth:`rename`)."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for _ in pool.map(lambda pair: self.rename(*pair), pairs):
                pass

    def delete(self, p: str) -> None:
        """Delete a path; callers only pass folders they created in the same run."""
        self._fs.delete(self._path(p), True)

    def list_dir(self, p: str) -> list[tuple[str, bool, int]]:
        """(name, is_dir, length) of the entries of a folder, or [] if it is missing."""
        path = self._path(p)
        if not self._fs.exists(path):
            return []
        out = []
        for s in self._fs.listStatus(path):
            is_dir = bool(s.isDirectory())
            out.append((s.getPath().getName(), is_dir, 0 if is_dir else int(s.getLen())))
        return out

    def names(self, p: str) -> list[str]:
        """Names of the entries of a folder, or [] if it is missing."""
        return [name for name, _, _ in self.list_dir(p)]

    def list_files(self, p: str) -> list[tuple[str, int]]:
        """(full path, length) of every file below a folder, recursively."""
        out = []
        it = self._fs.listFiles(self._path(p), True)
        while it.hasNext():
            s = it.next()
            out.append((s.getPath().toString(), int(s.getLen())))
        return out

    def write_text(self, p: str, text: str) -> None:
        """Write a small file atomically: to a hidden sibling, then rename."""
        tmp = self._path(p + f".{uuid.uuid4().hex[:8]}.tmp")
        stream = self._fs.create(tmp, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        target = self._path(p)
        if self._fs.exists(target):
            self._fs.delete(target, False)
        if not self._fs.rename(tmp, target):
            raise OSError(f"could not write {p}")

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
