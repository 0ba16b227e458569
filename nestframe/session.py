"""Session helpers: where a job may cut lineage and write its outputs.

Jobs never invent machine-local folders on a cluster.  Lineage is cut in the
shared folder the cluster names in ``spark.checkpoint.dir``; outputs go under
``spark.nestframe.output.dir`` when set, else under that same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.nestframe.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``, the same for every application.

    A local-mode session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a shared folder to run this job on a cluster")
        configured = tempfile.mkdtemp(prefix="nestframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder below ``shared_dir``, installed on the SparkContext."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str) -> str:
    """The folder a job writes its collections or tables to.

    The same job name maps to the same folder in every application, so a
    rerun overwrites the previous output instead of adding to it.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/nestframe-output"
    return f"{base.rstrip('/')}/{job}"


#: Folders of intermediate tables by scope, the innermost scope last.
_scopes: list[list[str]] = []


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run's intermediate tables."""
    path = f"{shared_dir(spark)}/nestframe-scratch/{job}-{uuid.uuid4().hex[:12]}"
    if _scopes:
        _scopes[-1].append(path)
    return path


def delete_scratch(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete folders that ``scratch_dir`` named in this run; frames that read them must have been used up."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that are written inside, once the work there is done or has failed.

    Write results that are still needed to a folder named before the scope.
    """
    _scopes.append([])
    try:
        yield
    finally:
        delete_scratch(spark, _scopes.pop())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a frame reading it.

    Reliable checkpoints survive executor loss, unlike cached or locally
    checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a frame reading it.

    Columnar files are faster to write and read than row checkpoints; use
    this when later steps do not depend on the partition layout, and
    ``cut_lineage`` when they do.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of the registry are narrow and compress well, so at Spark's own sizes one task sorts or groups many millions of them.
TASK_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "32m"}
#: How many partitions a shuffle starts with; adaptive execution joins small ones, but parts none that is too large to group.
PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SIZED_CONF = "spark.nestframe.sized.partitions"
#: Bytes of the largest stored table for each of them.
BYTES_PER_PARTITION = 2 << 20


def size_tasks(spark: SparkSession, table_bytes: int = 0) -> None:
    """Give tasks less to read and to group, so that their memory stays small as tables grow; sizes that the session names itself stay.

    ``table_bytes`` is the size of the largest table; shuffles get more partitions as it grows.
    """
    for name, size in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)
    if spark.conf.get(PARTITIONS_CONF, None) != spark.conf.get(SIZED_CONF, None):
        return
    wanted = table_bytes // BYTES_PER_PARTITION
    for name in (PARTITIONS_CONF, SIZED_CONF):
        if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(name, str(wanted))
        else:
            spark.conf.unset(name)


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle starts with, for those that have to name a number."""
    return int(spark.conf.get(PARTITIONS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def aligned_shuffles(spark: SparkSession, groups: int) -> Iterator[None]:
    """Start shuffles inside with a power of two of partitions: at least ``groups``, and up to as many as before.

    Rows that are exchanged by a key then share partitions with few of the
    groups that ``hash(key)`` modulo a smaller power of two makes.
    """
    names = (PARTITIONS_CONF, "spark.sql.shuffle.partitions")
    before = {name: spark.conf.get(name, None) for name in names}
    wanted = max(1 << (groups - 1).bit_length(), 1 << (shuffle_partitions(spark).bit_length() - 1))
    try:
        for name in names:
            spark.conf.set(name, str(wanted))
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def build_session(app_name: str = "nestframe", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on; used by the command-line entry points."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
