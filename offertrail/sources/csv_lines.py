"""Parse externally supplied CSV lines into typed rows, one record at a time.

Spark's CSV reader silently repairs stray and unclosed quotes. Ingestion must reject such lines
instead, so each line is validated against the RFC 4180 grammar before it is split into fields.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from offertrail.functions.times import parse_timestamp
from offertrail.sources.csv_files import read_raw_records
from offertrail.sources.schemas import FUNNEL_TABLES, LONG, TIMESTAMP, extend_schema

# Matches one RFC 4180 field. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
# Matches a well-formed record, which may span lines, and falls back to a single line.
_RECORD_PATTERN = (
    rf"((?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+|[^\n]*?)(?:\r?\n|\r?\z)"
)

_HEADER = "HEADER"
_MALFORMED = "MALFORMED_RECORD"
_UNKNOWN_TABLE = "UNKNOWN_TABLE"


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read CSV files as ``csv_lines`` rows, given a file, directory or glob for each table name.

    Skips blank lines and each file's header, regardless of its content. A quoted line break does
    not end a row. An unclosed quote invalidates only its own line: any following lines that Spark's
    reader merged into the same record are split out again.
    """
    records = regexp_extract_all("text", lit(_RECORD_PATTERN))
    lines = when(col("text").contains("\n"), records).otherwise(array("text"))
    table_dfs = [
        read_raw_records(spark, path).select(
            lit(table_name).alias("table_name"),
            "file_name",
            explode(lines).alias("line_text"),
        )
        for table_name, path in paths.items()
    ]
    non_empty_df = reduce(DataFrame.unionByName, table_dfs).filter(
        col("line_text") != ""
    )
    return non_empty_df.select(monotonically_increasing_id().alias("line_id"), "*")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``kind`` column: the table name for a valid record, otherwise a reason code."""
    kind_exprs = [
        when(
            col("table_name") == table_name,
            when(_is_header(schema), _HEADER)
            .when(_is_record(schema), table_name)
            .otherwise(_MALFORMED),
        )
        for table_name, schema in FUNNEL_TABLES.items()
    ]
    return lines_df.withColumn("kind", coalesce(*kind_exprs, lit(_UNKNOWN_TABLE)))


def parsed_schema(table_name: str) -> StructType:
    """Return the ``parse_records`` schema: the table's columns, ``line_id`` and ``bad_times``."""
    return extend_schema(
        FUNNEL_TABLES[table_name], line_id=LONG, bad_times=IntegerType()
    )


def parse_records(classified_df: DataFrame, table_name: str) -> DataFrame:
    """Parse one table's records from ``classify_lines`` output using its declared schema.

    Empty fields become null and all other strings are preserved exactly. Unparseable timestamps
    also become null, and ``bad_times`` counts them per line.
    """
    schema = FUNNEL_TABLES[table_name]
    table_lines_df = classified_df.filter(col("kind") == table_name)
    fields_df = table_lines_df.select(
        "line_id", _split_fields(col("line_text")).alias("fields")
    )
    unquoted_df = fields_df.select(
        *(
            _unquote(get("fields", index)).alias(name)
            for index, name in enumerate(schema.names)
        ),
        "line_id",
    )
    timestamps = {
        field.name: parse_timestamp(field.name)
        for field in schema
        if field.dataType == TIMESTAMP
    }
    error_flags = [
        (isnotnull(name) & isnull(parsed)).cast("int")
        for name, parsed in timestamps.items()
    ]
    return unquoted_df.withColumns({**timestamps, "bad_times": sum(error_flags)})


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the ``classify_lines`` rows that are neither headers nor records, with a ``reason``."""
    rejected_df = classified_df.filter(col("kind").isin(_MALFORMED, _UNKNOWN_TABLE))
    return rejected_df.withColumnRenamed("kind", "reason")


def _is_header(schema: StructType) -> Column:
    return col("line_text") == ",".join(schema.names)


def _is_record(schema: StructType) -> Column:
    return col("line_text").rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(schema) - 1}}}\z"
    )


def _split_fields(record: Column) -> Column:
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
