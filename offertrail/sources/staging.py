"""All-or-nothing replacement of outputs, so that a failed run leaves them all unchanged.

New versions are written under ``_staging`` and marked ready once all are complete. Only then are
they renamed into place. If a run is interrupted between renames, readers use the remaining staged
versions and the next writer completes the promotion. Previous versions are never deleted: they are
archived under ``_replaced`` for a retention policy to expire.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from offertrail.sources import files

_READY_MARKER = "_READY"


@contextmanager
def replacing(
    spark: SparkSession, folder: str, entries: Sequence[str]
) -> Iterator[str]:
    """Yield a staging directory for ``entries``, then replace all or none of them in ``folder``."""
    started_at = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    staging_dir = f"{folder}/_staging/{started_at}-{uuid.uuid4().hex}"
    files.make_dirs(spark, staging_dir)
    try:
        yield staging_dir
        missing_entries = set(entries) - set(files.names(spark, staging_dir))
        if missing_entries:
            raise RuntimeError(
                f"Nothing was written for {', '.join(sorted(missing_entries))}."
            )
        # Recover interrupted runs last, because the new versions may have read their staged files.
        for entry in entries:
            for interrupted_dir in _find_ready_staging_dirs(spark, folder, entry):
                _promote_staged_entry(spark, folder, interrupted_dir, entry)
    except BaseException:
        files.delete_scratch_dir(spark, staging_dir)
        raise
    files.make_dirs(spark, f"{staging_dir}/{_READY_MARKER}")
    for entry in entries:
        _promote_staged_entry(spark, folder, staging_dir, entry)
    files.delete_scratch_dir(spark, staging_dir)


def resolve_current_path(spark: SparkSession, folder: str, entry: str) -> str:
    """Return the path of the latest complete version of an entry."""
    return f"{next(_find_ready_staging_dirs(spark, folder, entry), folder)}/{entry}"


def _find_ready_staging_dirs(
    spark: SparkSession, folder: str, entry: str
) -> Iterator[str]:
    for run_id in files.names(spark, f"{folder}/_staging"):
        staging_dir = f"{folder}/_staging/{run_id}"
        if {_READY_MARKER, entry} <= set(files.names(spark, staging_dir)):
            yield staging_dir


def _promote_staged_entry(
    spark: SparkSession, folder: str, staging_dir: str, entry: str
) -> None:
    if files.exists(spark, f"{folder}/{entry}"):
        run_id = staging_dir.rpartition("/")[2]
        files.move(spark, f"{folder}/{entry}", f"{folder}/_replaced/{run_id}/{entry}")
    files.move(spark, f"{staging_dir}/{entry}", f"{folder}/{entry}")
