"""Where jobs write, and the few file-system steps that publish their output.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own, so that tests and single-machine runs work too; on a
cluster a missing setting is an error rather than a silent fallback to a
machine-local disk.

File-system calls go through Hadoop's ``FileSystem`` so that the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="pennant-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/pennant/{job}/run-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it exists, so nothing is ever replaced."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file written by :func:`write_text`."""
    return spark.read.text(path, wholetext=True).first()[0]


def list_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the entries directly under ``root`` (empty if it does not exist)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


# --- versions: folders that become visible through a commit marker ---------

COMMIT_MARKER = "_COMMITTED"


def new_version(prefix: str = "v") -> str:
    """A fresh version name that sorts after every earlier one of the same prefix."""
    return f"{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version_dir: str) -> None:
    write_text(spark, f"{version_dir}/{COMMIT_MARKER}", "")


def committed_versions(spark: SparkSession, root: str, prefix: str = "v") -> list[str]:
    """Committed version names under ``root``, oldest first."""
    return [
        n for n in list_names(spark, root)
        if n.startswith(f"{prefix}-") and exists(spark, f"{root}/{n}/{COMMIT_MARKER}")
    ]


def latest_version(spark: SparkSession, root: str, prefix: str = "v") -> str | None:
    names = committed_versions(spark, root, prefix)
    return names[-1] if names else None


# --- versions written by a stream's micro-batches ---------------------------

def batch_version(batch_id: int) -> str:
    """A fresh version name for one attempt at a micro-batch; names sort by batch, then time."""
    return new_version(f"b{batch_id:012d}")


def batch_of(version: str) -> int:
    return int(version[1:].split("-")[0])


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest committed attempt under ``root``, of a batch earlier than ``before`` if given."""
    for name in reversed(list_names(spark, root)):
        wanted = name.startswith("b") and (before is None or batch_of(name) < before)
        if wanted and exists(spark, f"{root}/{name}/{COMMIT_MARKER}"):
            return name
    return None
