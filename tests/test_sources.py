"""Tests for stores, CSV import and export, and incrementally written tables."""

import csv
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from offertrail import Store
from offertrail.jobs.loading import load_csv_files
from offertrail.sources import files
from offertrail.sources.batches import BatchLog
from offertrail.sources.csv_files import write_csv
from offertrail.sources.keyed import KeyedTable
from offertrail.sources.notes import MetadataFile
from offertrail.sources.schemas import INTERVIEWS
from tests.support import at, values, write_table

# Synthetic strings that CSV writers and readers tend to corrupt.
EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    ' "quoted" ',
    "back\\",
    '\\"',
    "two\nlines",
    "car\rriage",
    "both\r\n",
    " padded\t",
    "#hash",
    "NULL",
    "nul\x00",
    "Zoë 🌱",
    "long" * 50_000,
]


def test_csv_text_round_trips_through_spark_and_stdlib_reader(table, tmp_path, output):
    rows = [
        {"candidate_id": text, "email": text, "created_at": at(9.5)}
        for text in EDGE_CASE_TEXTS
    ]
    candidates_df = table("candidates", *rows)
    export = write_csv(candidates_df, str(tmp_path), "people")
    assert export.row_count == len(rows)
    assert Counter(values(export.rows)) == Counter(values(candidates_df))
    load_csv_files({"candidates": export.path}, output)
    assert Counter(values(output.candidates)) == Counter(values(candidates_df))

    csv.field_size_limit(10**6)
    parsed_rows = []
    for part_path in Path(export.path).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file, strict=True)
        assert header == candidates_df.columns
        parsed_rows += data_rows
    assert sorted(parsed_rows) == sorted(
        [t, "", t, "", "2026-01-05T09:30:00"] for t in EDGE_CASE_TEXTS
    )


def test_csv_round_trips_all_short_special_character_sequences(table, tmp_path, output):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product('",\\\n\r a', repeat=length)
    ]
    rows = (
        {"interview_id": t, "candidate_id": t[::-1], "interview_status": t}
        for t in texts
    )
    source_df = table("interviews", *rows)
    round_trip_df = write_csv(source_df, str(tmp_path), "runs").rows
    assert Counter(values(round_trip_df)) == Counter(values(source_df))
    load_csv_files({"interviews": str(tmp_path / "runs")}, output)
    assert Counter(values(output.interviews)) == Counter(values(source_df))


def test_create_does_not_overwrite_externally_written_table(spark, table, tmp_path):
    write_table(tmp_path, "interviews", [{"interview_id": "theirs"}])
    store = Store(spark, str(tmp_path))
    store.create("interviews", table("interviews", {"interview_id": "ours"}))
    assert values(store.interviews, "interview_id") == [("theirs",)]


def test_create_can_be_retried_after_failed_write(table, output):
    df = table("interviews", {"interview_id": "i1"})
    with pytest.raises(Exception, match="disk full"):
        output.create(
            "interviews", df.repartition(1).filter(raise_error("disk full").isNull())
        )
    assert not output.has("interviews")
    output.create("interviews", df)
    assert output.has("interviews") and values(output.interviews) == values(df)


def test_append_to_single_file_table_raises(spark, table, tmp_path):
    (tmp_path / "interviews.parquet").touch()
    with pytest.raises(NotADirectoryError):
        Store(spark, str(tmp_path)).append("interviews", table("interviews"))


def test_streaming_missing_table_raises(output):
    with pytest.raises(FileNotFoundError):
        output.stream("offer_events")


def inject_write_failure(df):
    return df.repartition(1).filter(raise_error("disk full").isNull())


def test_replace_all_is_atomic(spark, output, monkeypatch):
    def get_row_counts() -> list[int]:
        return [output.read(name).count() for name in "ab"]

    output.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        output.replace_all(
            {"a": spark.range(9), "b": inject_write_failure(spark.range(9))}
        )
    assert get_row_counts() == [1, 1] and not files.names(
        spark, f"{output.folder}/_staging"
    )

    original_move = files.move
    for moves_before_failure in range(4):
        move_fns = iter([original_move] * moves_before_failure + [None])
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(files, "move", lambda *args: next(move_fns)(*args))
            output.replace_all(
                dict.fromkeys("ab", spark.range(moves_before_failure + 2))
            )
        assert get_row_counts() == [moves_before_failure + 2] * 2
        output.replace_all({name: output.read(name).limit(1) for name in "ab"})
        assert get_row_counts() == [1, 1]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    previous_export = write_csv(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="disk full"):
        write_csv(inject_write_failure(spark.range(9)), str(tmp_path), "numbers")
    assert sorted(values(previous_export.rows)) == [(0,), (1,), (2,)]


def test_truncated_metadata_file_falls_back_to_previous_version(spark, tmp_path):
    metadata_file = MetadataFile(spark, str(tmp_path / "note"))
    metadata_file.write({"step": 1})
    files.write_text(spark, f"{metadata_file.path}.0", '[2, {"ste')
    assert metadata_file.read() == {"step": 1}
    metadata_file.write({"step": 2})
    assert metadata_file.read() == {"step": 2}


def test_upsert_replaces_all_rows_for_key_across_layer_merges(spark, table, tmp_path):
    def make_batch(*pairs: tuple):
        return table(
            "interviews", *({"candidate_id": k, "interview_id": v} for k, v in pairs)
        )

    def read_ids(before: int | None = None) -> list:
        return sorted(row.interview_id for row in keyed_table.read(before).collect())

    keyed_table = KeyedTable(spark, str(tmp_path), INTERVIEWS, "candidate_id")
    keyed_table.layers_per_merge = 2
    keyed_table.upsert(
        0, make_batch(("a", "a0"), ("a", "a0"), ("b", "b0"), (None, "null0"))
    )
    keyed_table.upsert(1, make_batch(("b", "b1"), ("b", "b1 too")))
    keyed_table.upsert(2, make_batch(("c", "lost in a repeat")))
    keyed_table.upsert(2, make_batch((None, "null2"), ("d", "d2")))
    assert read_ids() == ["a0", "a0", "b1", "b1 too", "d2", "null2"]
    assert read_ids(before=2) == ["a0", "a0", "b1", "b1 too", "null0"]

    with pytest.raises(Exception, match="disk full"):
        keyed_table.upsert(3, inject_write_failure(make_batch(("b", "never stored"))))
    keyed_table.upsert(keyed_table.next_number(), make_batch(("a", "a3")))
    assert keyed_table.layers() == [(0, 2, 6), (3, 3, 1)]
    assert read_ids() == ["a3", "b1", "b1 too", "d2", "null2"]
    assert keyed_table.superseded_folders() == [
        f"{tmp_path}/batches-{n}-{n}" for n in range(3)
    ]


def test_small_batches_are_merged_without_rewriting_base_layer(spark, tmp_path):
    def make_batch(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "string(id) AS interview_id"
        )

    keyed_table = KeyedTable(spark, str(tmp_path), INTERVIEWS, "interview_id")
    keyed_table.upsert(0, make_batch(0, 1000))
    for batch_id in range(1, 36):
        keyed_table.upsert(batch_id, make_batch(980 + batch_id, 981 + batch_id))
        assert len(keyed_table.layers()) <= 9
    assert (
        keyed_table.layers()[0] == (0, 0, 1000) and keyed_table.read().count() == 1016
    )


def test_key_lookup_handles_special_characters(spark, table, tmp_path):
    edge_case_df = table(
        "interviews",
        *({"interview_id": text} for text in [*EDGE_CASE_TEXTS[:-1], "'", "", None]),
    )
    filler_df = (
        spark.range(2000).selectExpr("string(id) AS interview_id").to(INTERVIEWS)
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), INTERVIEWS, "interview_id", searchable=True
    )
    keyed_table.upsert(0, edge_case_df.union(filler_df))
    assert Counter(values(keyed_table.matching(edge_case_df))) == Counter(
        values(edge_case_df.dropna(how="all"))
    )


def test_batch_log_ignores_uncommitted_batch(spark, table, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), INTERVIEWS)
    batch_log.write(1, table("interviews", {"interview_id": "i1"}))
    uncommitted_dir = Path(batch_log.path(2))
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut short on purpose")
    assert batch_log.next_number() == 2
    assert values(batch_log.read(), "interview_id") == [("i1",)]
