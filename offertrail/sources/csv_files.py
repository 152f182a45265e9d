"""Spreadsheet-compatible CSV exports that round-trip without loss.

Files are UTF-8 with a header and RFC 4180 quoting. Nulls and empty strings are both written as an
empty field, and timestamps are written with second precision.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count
from pyspark.sql.types import StructType

from offertrail.sources import staging

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap their size.
_ROWS_PER_FILE = 1_000_000


class CsvExport(NamedTuple):
    """An export's path, its row count, and a DataFrame that reads it back."""

    path: str
    row_count: int
    rows: DataFrame


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export, failing on malformed records. Use ``csv_lines`` for external files."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and unparsed ``text`` of every record, skipping file headers.

    With a single-column schema, Spark treats nearly every record as corrupt and returns its raw
    text in the corrupt record column.
    """
    reader = spark.read.schema("field string, record string").options(
        **_CSV_OPTIONS, multiLine=True
    )
    records_df = reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="record"
    ).csv(path)
    return records_df.select(
        "_metadata.file_name", coalesce("record", "field").alias("text")
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> CsvExport:
    """Write ``df`` as CSV to ``<output_dir>/<name>``, replacing any previous export."""
    path = f"{output_dir}/{name}"
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    writer.options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE)
    with staging.replacing(df.sparkSession, output_dir, [name]) as staging_dir:
        writer.csv(f"{staging_dir}/{name}")
    return CsvExport(
        path, observation.get["rows"], read_csv(df.sparkSession, path, df.schema)
    )
