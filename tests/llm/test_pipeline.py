"""Check that each stage consumes the previous stage's output and preserves clean documents."""

from collections import Counter

import pytest

import corpus_pipeline
from offertrail.llm.tokenizing import decode
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import values


@pytest.fixture
def run(spark, frame, tmp_path):
    def run_pipeline(documents, labels, benchmark) -> Counter:
        tables = {
            "documents": frame(documents),
            "labels": frame(labels, "doc_id long, toxic int"),
            "benchmark": frame(benchmark, "item_id long, text string"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return Counter(values(decode(corpus_pipeline.run(spark, str(tmp_path)))))

    return run_pipeline


def test_removes_injected_bad_content_and_keeps_clean_documents(run):
    # "blorks" is a made-up insult.
    clean_rows = [(n, generate_text(n + 10, 80)) for n in range(100, 200)]
    toxic_rows = [(n, f"{generate_text(n + 10, 200)} blorks") for n in range(30)]
    passage = generate_text(5000, 60)
    benchmark_text = generate_text(5001, 30)
    injected_rows = [
        (300, clean_rows[0][1]),
        (301, clean_rows[1][1] + " again"),
        (302, toxic_rows[0][1].removesuffix(" blorks")),
        (303, f"{generate_text(5002, 90)}<{passage}>"),
        (304, f"{generate_text(5003, 90)}[{passage}]"),
        (305, f"{generate_text(5004, 90)} {benchmark_text}"),
    ]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 180)]
    expected = [
        *clean_rows,
        injected_rows[2],
        injected_rows[3],
        (304, f"{generate_text(5003, 90)}[]"),
    ]
    # "one" is a duplicate of "One". Among rows that share an ID, the smallest is kept.
    expected += [
        (n, text or "")
        for n, text in make_edge_case_rows()
        if text != "one" and n != 9100
    ]
    expected += [min(row for row in make_edge_case_rows() if row[0] == 9100)]
    assert run(
        clean_rows + toxic_rows + injected_rows + make_edge_case_rows(),
        labels,
        [(1, benchmark_text)],
    ) == Counter(expected)


def test_handles_empty_input(run):
    assert not run([], [], [])
