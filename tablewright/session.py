"""Session helpers: a local session for tests and runs, and the shared folder
where jobs keep their outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tablewright") -> SparkSession:
    """A local session configured as the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tablewright-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries planned inside drop their shuffle files as soon as they end,
    instead of when the JVM next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder (never a local one): cuts lineage and
    survives the loss of executors.  Nothing reads the shuffles behind it
    again, so their files go at once."""
    shared_root(df.sparkSession)
    with releasing_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


class ScratchTables:
    """Tables that a job needs only while it runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` as the new table ``name`` and reads it back."""
        with releasing_shuffles(self._spark):
            df.select("*").write.parquet(f"{self._folder}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[ScratchTables]:
    """Tables in a new folder of the shared root, which is removed at the end
    of the block.  They cut lineage like a checkpoint, but are compressed and
    read by column.  What outlives the block must not read them."""
    folder = run_folder(spark, name)
    try:
        yield ScratchTables(spark, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def local_path(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system of that path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Moves a folder of this run to a place that does not exist yet; a missing
    one, of a table without rows, becomes an empty folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path(source)):
        fs.mkdirs(path(target).getParent())
        if not fs.rename(path(source), path(target)):
            raise OSError(f"could not move {source} to {target}")
    else:
        fs.mkdirs(path(target))


def cluster_conf(input_bytes: int, executor_cores: int = 1000 * 4, target_partition_bytes: int = 256 * 1024 ** 2) -> dict:
    """Settings that size a job's partitions for its input.

    Shuffles start with enough partitions for ``target_partition_bytes`` each
    (never fewer than twice the cores) and AQE coalesces the small ones and
    splits skewed ones at run time; scans split files at 256 MiB.  For about
    100 TB of input this gives some 400,000 initial shuffle partitions.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 ** 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
        "spark.sql.session.timeZone": "UTC",
    }
