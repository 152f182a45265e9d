"""A table store backed by a directory of Parquet tables."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offertrail.scale.concurrent import run_concurrently
from offertrail.sources import files, staging
from offertrail.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Store:
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a directory of files.

    Every read lists the table's files again, so it reflects all earlier writes. A table must have
    only one writer at a time.
    """

    spark: SparkSession
    folder: str

    @property
    def candidates(self) -> DataFrame:
        return self.read("candidates")

    @property
    def offers(self) -> DataFrame:
        return self.read("offers")

    @property
    def interviews(self) -> DataFrame:
        return self.read("interviews")

    @property
    def events(self) -> DataFrame:
        return self.read("offer_events")

    @property
    def changes(self) -> DataFrame:
        return self.read("offer_changes")

    @property
    def requests(self) -> DataFrame:
        return self.read("verify_requests")

    def path(self, name: str) -> str:
        """Return the table's current path."""
        return staging.resolve_current_path(self.spark, self.folder, f"{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table using ``schema``, falling back to its declared schema, then to inference."""
        schema = schema or SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def read_with_origin(self, name: str, column: str) -> DataFrame:
        """Read a table, adding a hash of each row's file name and index to distinguish duplicates.

        Unlike a random number, the hash is deterministic across task retries.
        """
        origin_hash = F.hash("_metadata.file_name", "_metadata.row_index")
        return self.read(name).withColumn(column, origin_hash)

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream that processes each file once."""
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"There is no table to stream at {self.path(name)}."
            )
        # The file source rejects a path to a single file, but a glob works for files and folders.
        path_glob = f"{self.folder}/{{{name}.parquet}}"
        # The default maxFileAge would skip late files dated over a week before the newest one.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path_glob)

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table from ``df`` if it does not already exist."""
        if not self.has(name):
            self.replace(name, df)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. ``df`` may derive from the same table."""
        return self.replace_all({name: df})[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables and read them back. If any write fails, none is replaced."""
        entries = [f"{name}.parquet" for name in tables]
        with staging.replacing(self.spark, self.folder, entries) as staging_dir:
            writes = {
                name: partial(df.write.parquet, f"{staging_dir}/{name}.parquet")
                for name, df in tables.items()
            }
            run_concurrently(self.spark, writes)
        return {name: self.read(name, df.schema) for name, df in tables.items()}

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, selecting only the columns in its declared schema."""
        if files.is_file(self.spark, self.path(name)):
            raise NotADirectoryError(
                f"{self.path(name)} is one file. Load it into a store first."
            )
        # Appends share a staging directory by default, so the next commit would also publish
        # files left behind by a killed job. A random attempt ID isolates each append.
        write_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        writer = df.select(*SCHEMAS[name].names).write.options(**write_options)
        writer.parquet(self.path(name), mode="append")
