"""Session helpers: where jobs keep checkpoints and intermediate tables.

On a cluster every intermediate table and streaming checkpoint must live on
shared storage, never on a machine-local disk.  The cluster names that shared
folder in ``spark.checkpoint.dir``; all helpers here derive their paths from
it and refuse to invent a local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    A session in local mode runs on one machine, whose disk is then the shared
    storage: if the setting is missing there, a fresh scratch folder is used
    and recorded in the session.  On a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="inkstream-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/inkstream/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """Return ``(FileSystem, Path)`` for ``path`` through Spark's Hadoop client."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let this session list many folders in a few tasks per core instead of one task for each.

    A landing folder has a sub-folder per delivery, and starting a task takes far longer than
    listing one.  A stream lists with the session's setting as long as it runs, so it stays.
    A lower setting of the session's own is kept.
    """
    tasks = max(32, 4 * spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(LISTING_CONF)) > tasks:
        spark.conf.set(LISTING_CONF, str(tasks))
