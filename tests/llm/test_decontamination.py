from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm import decontamination, queries
from tests.comparison import assert_same_rows
from tests.llm import prose

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=150))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert decontamination.min_substring_edit_distance(
        pattern, text
    ) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.2, 0.45])
def test_index_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(1, 16)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(60)]
    index = decontamination.PieceIndex(
        range(len(items)), pa.array(map(" ".join, items)), error_rate
    )
    for text, matches in zip(
        texts, index.search(pa.array(map(" ".join, texts))).to_pylist()
    ):
        distances = {
            i: reference_edit_distance(item, text) for i, item in enumerate(items)
        }
        expected = {
            i: edits
            for i, edits in distances.items()
            if edits <= int(error_rate * len(items[i]))
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected


def test_index_supports_vocabulary_larger_than_unicode_range():
    items = [
        " ".join(f"w{word_id}" for word_id in range(start, start + 40))
        for start in range(0, 1_200_000, 40)
    ]
    index = decontamination.PieceIndex(range(len(items)), pa.array(items), 0.2)
    texts = [
        f"before {items[-1].replace('w1199990', 'changed')} after",
        items[0],
        "w1 w2 w3",
    ]
    expected = [
        [{"edits": 1, "item_id": len(items) - 1}],
        [{"edits": 0, "item_id": 0}],
        [],
    ]
    assert index.search(pa.array(texts)).to_pylist() == expected


def test_no_match_across_text_boundaries_or_on_prefix_only():
    item = prose.words(1, 30)
    index = decontamination.PieceIndex([5], pa.array([" ".join(item)]), 0)
    matches = index.search(
        pa.array(map(" ".join, [item[:4], item[4:], item[:29], item]))
    ).to_pylist()
    assert matches == [[], [], [], [{"edits": 0, "item_id": 5}]]


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 150])
def test_detects_fuzzy_matches_regardless_of_shard_count(
    documents, wide_frame, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    item = prose.words(1, 20)
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, None),
        (9, "?!"),
        (None, "今天天气很好"),
    ]
    texts = [
        ",\n".join([prose.text(2, 40), *item]).upper(),
        " ".join(
            [*item[:3], "new", *item[3:9], *item[10:14], "other", "words", *item[16:]]
        ),
        " ".join("changed" if i % 4 == 2 else word for i, word in enumerate(item)),
        "他说今天天气真好啊",
    ]
    docs_df = documents([*enumerate(texts), (4, None)] * 2)
    benchmark_df = wide_frame(items, BENCHMARK_SCHEMA)
    actual = (
        decontamination.detect_contamination(docs_df, benchmark_df)
        .select("doc_id", "matches")
        .collect()
    )
    assert sorted(actual) == sorted(
        [*enumerate([[(0, 7)], [(4, 7)], [], [(1, None)], []])] * 2
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        docs_df.filter("doc_id IN (2, 4)"),
    )


def test_handles_edge_case_rows_and_empty_tables(documents, wide_frame):
    rows = prose.make_edge_case_documents()
    benchmark_df = wide_frame(
        [(1, " ".join(prose.words(9003, 60_000)[-15:]))], BENCHMARK_SCHEMA
    )
    result_df = decontamination.detect_contamination(documents(rows), benchmark_df)
    assert_same_rows(
        result_df.select("doc_id", "contaminated"),
        [(doc_id, doc_id == 9003) for doc_id, _ in rows],
    )
    assert (
        decontamination.detect_contamination(documents([]), benchmark_df).collect()
        == []
    )
    assert_same_rows(
        decontamination.drop_contaminated(documents(rows), benchmark_df.limit(0)),
        documents(rows),
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.lower()
        for (text,) in prose.read_table_rows(sample_dir, "benchmark", "text")
    ]
    docs = prose.read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
