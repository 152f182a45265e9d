"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark writes this marker last, after all data files in the directory are committed.
_SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file, not a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of directories that match a glob and contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve_path(spark, f"{pattern}/{_SUCCESS_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or []
    ]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    try:
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
        return []
    return [status.getPath().getName() for status in statuses]


def move(spark: SparkSession, path: str, free_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, free_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} to {free_path}.")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def delete_scratch_dir(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _resolve_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def delete_scratch_dir_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a scratch directory created by this run for deletion at application exit."""
    fs, hadoop_path = _resolve_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
