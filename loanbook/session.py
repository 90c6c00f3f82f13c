"""Session settings and the shared working folder for written tables.

Jobs that store tables (the credit report, histories, upsert targets) write
under a folder taken from `spark.checkpoint.dir`, which a cluster points at
shared storage. Only when that setting is absent (a local run or a test) is
a fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles start with this many partitions and small ones are joined again, so
    # what one task holds stays the same however large the feeds are.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    # Hashed keys take about half the space that Spark's default codec needs.
    "spark.sql.parquet.compression.codec": "zstd",
    # Running totals of every account and month outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Let a join on (account_id, month) reuse inputs already hash-partitioned
    # on account_id by the statement and payment windows, instead of
    # shuffling both sides again on the full key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC clock, AQE, dynamic overwrite)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests; clusters build their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("loanbook")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Only a local session may leave it unset and then gets a fresh local folder;
    on a cluster other machines could not read that.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="loanbook-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def visible_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`, asked of the file system that Spark uses for it.

    Hidden and unfinished ones are left out; a file gives its own name, a missing
    path none. Errors of the store are raised, not taken for absence.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []
    return [name for name in names if not name.startswith(("_", "."))]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at `path`.

    A folder without visible files counts as absent: an empty table, or one whose
    first write was stopped.
    """
    return bool(visible_names(spark, path))
