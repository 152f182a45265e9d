"""Helpers for building small tables and comparing results."""

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from offertrail.sources.schemas import SCHEMAS

Record = Mapping[str, object]

BASE_TIME = datetime(2026, 1, 5)


def at(hours: float = 0, **offset: float) -> datetime:
    """Return a timestamp offset from midnight on Monday, 5 January 2026."""
    return BASE_TIME + timedelta(hours=hours, **offset)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_offer_hash(offer: Record, tag: str = "OFFER_V1") -> str:
    created_at = offer.get("created_timestamp")
    created_iso = created_at and created_at.isoformat(timespec="seconds")
    return sha256(
        "|".join(
            map(str, [offer.get("candidate_id"), offer["offer_id"], created_iso, tag])
        )
    )


def write_table(
    folder: Path, name: str, records: Iterable[Record], part: str = "0"
) -> None:
    """Write one Parquet part file to a table. Columns missing from a record are null."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name]))
    pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")


def write_tables(folder: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write every table in `SCHEMAS`, empty if not provided, and return the folder path."""
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


def run_duckdb_query(folder: str | Path, sql: str) -> list[dict]:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_glob), union_by_name=True).create_view(
                    name
                )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def assert_same_records(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that two results are equal as multisets, comparing floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_record_sort_key),
        sorted(expected, key=_record_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def _record_sort_key(record: Record) -> tuple:
    column_values = [record[name] for name in sorted(record)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in column_values
    ]
    return non_float_key, [value for value in column_values if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_valid_slot(interview: Record) -> None:
    """Assert scheduling 2-5 days plus at most 8 hours after acceptance, in whole seconds."""
    delay = interview["schedule_time"] - interview["accepted_timestamp"]
    assert (
        delay.days in (2, 3, 4, 5)
        and delay.seconds <= 28_800
        and not delay.microseconds
    )
    assert interview["interview_status"] == "Scheduled"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def get_executed_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
