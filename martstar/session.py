"""Session helpers: building a session and locating shared storage.

On a cluster the shared folder comes from ``spark.checkpoint.dir`` (set by the
cluster operator); the warehouse and all lineage checkpoints live below it.
Only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Where a local session remembers the folder made for it.
OWN_FOLDER = "martstar.shared.folder"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "martstar") -> SparkSession:
    """A local session with adaptive execution on, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_folder(spark)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    This is the configured ``spark.checkpoint.dir`` itself (Spark checkpoints
    into a per-session subfolder of it, but stored tables must outlive the
    session). When nothing is configured and the session is local, a private
    temporary folder is created and registered; a cluster session without one
    is a configuration error, because machine-local folders are not visible
    to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(OWN_FOLDER, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running martstar jobs")
    folder = tempfile.mkdtemp(prefix="martstar-")
    sc.setCheckpointDir(folder)
    spark.conf.set(OWN_FOLDER, folder)
    return folder


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of each query as soon as the query ends.

    Otherwise they stay until the driver's garbage collector finds them unused,
    and jobs that store many results in turn pile them up on the executors' disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, named by ``parts``."""
    return "/".join([shared_folder(spark), "martstar", *parts])


def source_tag(path: str) -> str:
    """A short stable name for an input folder, so each input gets its own warehouse."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
