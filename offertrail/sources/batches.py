"""Parquet tables written in numbered batches, for streams and change feeds.

Each batch has its own directory and becomes visible only once its write has committed. Rewriting a
batch ID overwrites that batch, so replaying the last batch after a restart creates no duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offertrail.sources import files
from offertrail.sources.schemas import LONG, extend_schema, empty_dataframe


@dataclass(frozen=True)
class BatchLog:
    """A log of batches stored as ``<folder>/batch=<batch_id>``."""

    spark: SparkSession
    folder: str
    schema: StructType

    def path(self, batch_id: int) -> str:
        """Return the directory of a batch."""
        return f"{self.folder}/batch={batch_id}"

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        dir_names = files.list_committed_dirs(self.spark, f"{self.folder}/batch=*")
        return sorted(int(name.removeprefix("batch=")) for name in dir_names)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.is_committed(self.spark, self.path(batch_id))

    def next_number(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.numbers(), default=0) + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and read it back."""
        writer = df.select(*self.schema.names).write.options(
            **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self.path(batch_id), mode="overwrite")
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.numbered([batch_id]).drop("batch")

    def read(self) -> DataFrame:
        """Read all committed batches, for append-only tables."""
        return self.numbered(self.numbers()).drop("batch")

    def latest(self) -> DataFrame:
        """Read the last committed batch, for tables where each batch is a full snapshot."""
        return self.numbered(self.numbers()[-1:]).drop("batch")

    def numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in the ``batch`` column."""
        schema = extend_schema(self.schema, batch=LONG)
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self.path, batch_ids)).select(*schema.names)
