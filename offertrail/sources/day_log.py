"""A Parquet event log partitioned by day, with idempotent appends and compaction.

Each change is written to a staging directory and recorded in a metadata file before it is applied
to the partitions. The next writer completes any change that was recorded but not applied. Only one
writer at a time is supported.
"""

import logging
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from offertrail.scale.partitions import repartition_fixed
from offertrail.sources import files
from offertrail.sources.notes import MetadataFile
from offertrail.sources.schemas import (
    DATE,
    LONG,
    OFFER_EVENTS,
    extend_schema,
    empty_dataframe,
    build_schema,
)

DATED_EVENTS = extend_schema(OFFER_EVENTS, event_day=DATE)

# A partition needs compaction if it has more than ceil(bytes / _MIN_FILE_BYTES) files.
_MIN_FILE_BYTES = 32 << 20
_TARGET_FILE = 128 << 20
# Spark's placeholder for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class DayPartitionedLog:
    """Rows stored as ``<folder>/event_day=<date>``. Null dates get their own partition."""

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: StructType = DATED_EVENTS
    ):
        self.spark = spark
        self.folder = table_dir
        self.schema = schema
        self._note = MetadataFile(spark, f"{table_dir}/_progress")

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless this batch ID or a later one has already been appended."""
        progress = self._settle()
        if batch_id <= progress.get("delivered", -1):
            # A streaming query commits its state only if the replayed batch is actually computed.
            df.write.format("noop").mode("append").save()
            return
        staging_dir = self._new_staging()
        # Rebalancing writes one file for a small partition and splits a large one across tasks.
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", "event_day")
        rebalanced_df.write.partitionBy("event_day").parquet(
            f"{self.folder}/{staging_dir}"
        )
        self._commit({"delivered": batch_id, "arriving": staging_dir}, staging_dir)

    def compact(self, as_of: date) -> list[date | None]:
        """Compact closed partitions that have too many small files, and return their dates."""
        progress, compacted_days = self._settle(), {}
        max_files = ceil(col("bytes") / _MIN_FILE_BYTES)
        needs_compaction = is_day_closed(as_of) & (col("files") > max_files)
        fragmented = self.sizes().filter(needs_compaction).collect()
        while fragmented:
            # There is at most one entry per calendar day, so this stays small.
            file_counts = {
                str(row.event_day or ""): max(row.bytes // _TARGET_FILE, 1)
                for row in fragmented
            }
            staging_dir = self._new_staging()
            df = self._load(
                self.spark.read.format("parquet").schema(self.schema), file_counts
            )
            df.write.parquet(f"{self.folder}/{staging_dir}")
            self._commit(
                {**progress, "rewriting": staging_dir, "files": file_counts},
                staging_dir,
            )
            compacted_days |= {row.event_day: True for row in fragmented}
            # Merging files can shrink a partition enough that it needs another pass, unless it is
            # already down to one file.
            recheck_days = [day for day, count in file_counts.items() if count > 1]
            fragmented = (
                self.sizes(recheck_days).filter(needs_compaction).collect()
                if recheck_days
                else []
            )
        log.info("Compacted %d days of %s", len(compacted_days), self.folder)
        return list(compacted_days)

    def read(self) -> DataFrame:
        """Read every row exactly once, even after a partially applied change."""
        if not files.exists(self.spark, self.folder):
            return empty_dataframe(self.spark, self.schema)
        progress, df = self._note.read(), self._scan("")
        if "arriving" in progress:
            return df.union(self._scan(progress["arriving"]))
        if "rewriting" in progress:
            unaffected_df = df.filter(~_day_partition_value().isin(*progress["files"]))
            return unaffected_df.union(self._scan(progress["rewriting"]))
        return df

    def sizes(self, days: Iterable[str] = ()) -> DataFrame:
        """Return each partition's ``files`` count and total ``bytes`` without opening any file.

        ``days`` optionally selects existing partitions, given as ISO dates or "" for null.
        """
        if not any(
            name.startswith("event_day=")
            for name in files.names(self.spark, self.folder)
        ):
            return empty_dataframe(
                self.spark, build_schema(event_day=DATE, files=LONG, bytes=LONG)
            )
        files_df = self._load(self.spark.read.format("binaryFile"), days)
        return files_df.groupBy(col("event_day").cast("date")).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def _new_staging(self) -> str:
        return f"_staging/{uuid.uuid4().hex}"

    def _load(self, reader: DataFrameReader, days: Iterable[str]) -> DataFrame:
        """Load the given partitions without listing any others, or all if ``days`` is empty."""
        partition_dirs = [
            f"{self.folder}/event_day={day or _NULL_PARTITION}" for day in days
        ]
        return reader.option("basePath", self.folder).load(
            partition_dirs or self.folder
        )

    def _scan(self, subdir: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(f"{self.folder}/{subdir}")
        return df.select(*self.schema.names)

    def _commit(self, progress: dict, staging_dir: str) -> None:
        self._note.write(progress)
        self._settle()
        files.delete_scratch_dir(self.spark, f"{self.folder}/{staging_dir}")

    def _settle(self) -> dict:
        """Apply the pending append or compaction, if any. Both are idempotent."""
        progress = self._note.read()
        if "arriving" in progress:
            self._move_in(f"{self.folder}/{progress.pop('arriving')}")
        elif "rewriting" in progress:
            self._rewrite(self._scan(progress.pop("rewriting")), progress.pop("files"))
        else:
            return progress
        self._note.write(progress)
        return progress

    def _move_in(self, staging_dir: str) -> None:
        existing_names = set(files.names(self.spark, self.folder))
        for partition in files.names(self.spark, staging_dir):
            if not partition.startswith("event_day="):
                continue
            paths_to_move = [partition]
            if partition in existing_names:
                paths_to_move = [
                    f"{partition}/{name}"
                    for name in files.names(self.spark, f"{staging_dir}/{partition}")
                ]
            for path in paths_to_move:
                files.move(self.spark, f"{staging_dir}/{path}", f"{self.folder}/{path}")

    def _rewrite(self, df: DataFrame, file_counts: dict[str, int]) -> None:
        count_by_day = map_from_arrays(
            lit(list(file_counts)), lit(list(file_counts.values()))
        )
        salted_df = df.withColumn(
            "_file", pmod(xxhash64(*df.columns), count_by_day[_day_partition_value()])
        )
        writer = (
            repartition_fixed(salted_df, "event_day", "_file")
            .drop("_file")
            .write.partitionBy("event_day")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )


def is_day_closed(as_of: date) -> Column:
    """Return whether ``event_day`` is null or before ``as_of``."""
    return isnull("event_day") | (col("event_day") < as_of)


def _day_partition_value() -> Column:
    return coalesce(col("event_day").cast("string"), lit(""))
