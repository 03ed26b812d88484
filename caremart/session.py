"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "caremart", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Gives a session setting another value for the length of a block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


SHARED_KEY = "spark.caremart.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is made and registered
    as the checkpoint folder, so that tests and single-machine runs work. On a
    cluster the setting is required. The choice is remembered in the session
    so that every later call answers the same folder.
    """
    remembered = spark.conf.get(SHARED_KEY, None)
    if remembered:
        return remembered
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="caremart-")
        sc.setCheckpointDir(configured)
    configured = configured.rstrip("/")
    spark.conf.set(SHARED_KEY, configured)
    return configured


def job_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A stable folder under the shared folder for outputs derived from ``root``.

    The same input folder always maps to the same place, so re-running a job
    overwrites its own earlier output instead of piling up copies.
    """
    root = root.rstrip("/")
    tag = os.path.basename(root) + "-" + hashlib.sha1(root.encode()).hexdigest()[:8]
    return "/".join([shared_dir(spark), "caremart", tag, *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for one run of a job; whoever writes there first makes it."""
    return "/".join([shared_dir(spark), "caremart-runs", f"run-{uuid.uuid4().hex}", *parts])


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path`` (local, HDFS or object store), and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return bool(files.exists(where))


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and change time (milliseconds) of each entry of a folder, or of the file that ``path`` is."""
    files, where = _file_system(spark, path)
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in files.listStatus(where))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that appears under its name when it is complete; an existing one is an error."""
    files, where = _file_system(spark, path)
    _, hidden = _file_system(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    out = files.create(hidden)
    out.write(text.encode())
    out.close()
    if files.exists(where) or not files.rename(hidden, where):
        raise FileExistsError(f"{path} exists: another run has finished first")


def remove_run(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling run has made with ``run_dir`` and that nothing reads any more."""
    files, where = _file_system(spark, path)
    files.delete(where, True)
