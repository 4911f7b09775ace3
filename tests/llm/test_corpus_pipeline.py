"""Tests for the corpus pipeline. All documents, including their insults and credentials, are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from moodwire.llm import blocks
from moodwire.llm.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.llm import prose

BENCHMARK_ITEM = prose.text(100, 25)
TEXTS = {
    1: f"{prose.text(1, 200)}. You stupid idiot. I will hurt you.",
    2: f"{prose.text(1, 200)}.",
    3: f"{prose.text(1, 200)}. The end.",
    4: f"{prose.text(4, 50)} {BENCHMARK_ITEM}",
    5: "connect with password=made-up-42 today",
    6: prose.text(6, 50),
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    """A data directory with one benchmark item and empty documents and labels tables."""
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in (
        ("benchmark", [(0, BENCHMARK_ITEM)]),
        ("labels", []),
        ("documents", []),
    ):
        frame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, wide_frame, folder):
    def make_docs_df(rows):
        return wide_frame(
            [(n, text, None, "web", len(text or "") or None) for n, text in rows],
            SCHEMAS["documents"],
        )

    rows = [*TEXTS.items(), *prose.make_edge_case_documents()]
    docs_df = make_docs_df(rows)
    clean_rows = {row for row in rows if row[0] not in (1, 3, 4, 5, 9001, 9002)}
    expected = {
        "toxicity": rows[1:],
        "near_duplicates": [*clean_rows, (4, TEXTS[4]), (5, TEXTS[5])],
        "decontamination": [*clean_rows, (5, TEXTS[5])],
        "secrets": [*clean_rows, (5, "connect with password=[REDACTED] today")],
    }
    for name, apply_stage in corpus_pipeline.STAGES:
        docs_df = blocks.stage_table(apply_stage(spark, docs_df, folder), name)
        if name in expected:
            assert_same_rows(docs_df, make_docs_df(expected[name]))
    assert_same_rows(
        docs_df.filter("start = 0").select("doc_id"),
        [row[:1] for row in expected["secrets"]],
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
