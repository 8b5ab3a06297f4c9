"""Session helpers: a local session for development and shared work folders.

On a cluster the session is built by the platform. Jobs then read
``spark.checkpoint.dir`` (a shared, fault-tolerant folder) for checkpoints and
run folders; a private folder is only created when that setting is unset, as in
local development and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session configured like the production defaults (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Uses ``spark.checkpoint.dir`` when it is set (the cluster's shared folder).
    When it is unset on a local master, as in development and tests, a private
    folder is created and registered so that ``DataFrame.checkpoint()`` works.
    On a cluster an unset setting is an error: a folder on one machine is not
    visible to the executors and would not survive losing that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="marketlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through the Hadoop file system of the session."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def any_file(spark: SparkSession, pattern: str) -> bool:
    """Whether some file matches a path pattern, through the Hadoop file system of the session."""
    fs, hpath = _fs_path(spark, pattern)
    return len(fs.globStatus(hpath) or []) > 0


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written, through the Hadoop file system of the session."""
    fs, hpath = _fs_path(spark, folder)
    fs.delete(hpath, True)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a path pattern whose Spark write finished, in order of their paths."""
    fs, hpath = _fs_path(spark, pattern.rstrip("/") + "/_SUCCESS")
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(hpath) or [])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file ``name`` in ``folder`` (after a step finished)."""
    fs, hpath = _fs_path(spark, folder.rstrip("/") + "/" + name)
    fs.create(hpath, True).close()


def has_marker(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, folder.rstrip("/") + "/" + name)
