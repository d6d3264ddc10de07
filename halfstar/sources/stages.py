"""Stage store: named intermediate tables written once and read back on a rerun.

A stage is a Parquet table under ``<root>/<name>/``. Each write goes to a fresh
``attempt-<uuid>`` folder, and Spark's ``_SUCCESS`` marker commits it. Readers take the first
committed attempt in name order, so a job that stops half way leaves at most an uncommitted
attempt behind, and a rerun resumes from every stage that did commit. Nothing is ever
overwritten or deleted, which keeps concurrent runs over the same inputs safe: every
committed attempt of a deterministic stage holds the same rows.

The root lives under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
written stages survive the loss of any executor. Paths go through the Hadoop FileSystem API,
so the store works on HDFS, object stores and local disks alike.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder as it was configured; sets one only where there is none.

    Spark puts the checkpoints of every session into a new folder within the configured one.
    Stages lie beside those folders, so that a later session finds them. A local session
    without a setting (as in tests) gets a fresh temporary folder; a cluster session without
    one is an error, since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="halfstar-ckpt-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _code_version() -> str:
    """Hash of this package's source, so stages written by other code are never reused."""
    import pathlib

    h = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parents[1]
    for f in sorted(root.rglob("*.py")):
        h.update(f.read_bytes())
    return h.hexdigest()


CODE_VERSION = _code_version()


def input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Short hash of the code version and the input files' names, sizes and modification times."""
    h = hashlib.sha1(CODE_VERSION.encode())
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        h.update(path.encode())
        if not fs.exists(p):
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


#: Files that a task may hold open while it writes a table with partitions. With more of them it sorts its rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "16"


class StageStore:
    """Writes named stage tables once and reads committed ones back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, paths: Iterable[str], tag: str = "stages"):
        """Store keyed by the inputs, under the shared checkpoint folder."""
        key = input_fingerprint(spark, paths)
        return cls(spark, f"{checkpoint_root(spark)}/halfstar-{tag}/{key}")

    def path(self, name: str) -> str | None:
        """Path of the first committed attempt of stage ``name``, or None."""
        base = f"{self.root}/{name}"
        for attempt in list_dir(self.spark, base):
            if attempt.startswith("attempt-") and path_exists(
                self.spark, f"{base}/{attempt}/_SUCCESS"
            ):
                return f"{base}/{attempt}"
        return None

    def has(self, name: str) -> bool:
        return self.path(name) is not None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new attempt of stage ``name`` and return the committed path."""
        target = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if not partition_by:
            writer.parquet(target)
            return self.path(name) or target
        before = self.spark.conf.get(OPEN_FILES[0])
        self.spark.conf.set(*OPEN_FILES)
        try:
            writer.partitionBy(*partition_by).parquet(target)
        finally:
            self.spark.conf.set(OPEN_FILES[0], before)
        return self.path(name) or target

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise FileNotFoundError(f"stage {name!r} has not been written under {self.root}")
        return self.spark.read.parquet(path)

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The committed stage ``name``; builds and writes it first if no attempt committed."""
        if not self.has(name):
            self.write(name, build(), partition_by)
        return self.read(name)
