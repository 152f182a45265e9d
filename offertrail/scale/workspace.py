"""The directory shared by all executors, used for checkpoints and outputs with no other location."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from offertrail.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if there is none. A cluster does not, because
    its executors could not see it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="offertrail-")
    files.delete_scratch_dir_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/offertrail-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block when it ends, not at application exit.

    DataFrames that read them cannot be used afterwards, so write or ``checkpoint`` those first.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            files.delete_scratch_dir(spark, scratch_dir)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when its ``scratch_scope`` or the application ends."""
    scratch_dir = new_shared_path(spark)
    files.make_dirs(spark, scratch_dir)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        files.delete_scratch_dir_on_exit(spark, scratch_dir)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back, so that Spark has size statistics.

    Use this for a join side that is usually small but unbounded. If it is under the broadcast
    threshold, Spark broadcasts it and avoids shuffling the other side. Otherwise Spark uses a
    regular shuffle join.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    df.write.parquet(scratch_dir, mode="append")
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``df`` partitioned by ``partition_column``, so filters on it prune partitions."""
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    df.write.partitionBy(partition_column).parquet(scratch_dir, mode="append")
    return spark.read.schema(df.schema).parquet(scratch_dir).select(*df.columns)


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the result of an expensive step as a scratch table and delete its shuffle files.

    Spark would otherwise keep those files until the next garbage collection, in addition to the
    next step's shuffle files. Unlike a checkpoint, the table is compressed and columnar.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        return materialize_with_stats(df)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_with_stats(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, "false")
