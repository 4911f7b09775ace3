from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm import queries, repeated_passages
from moodwire.llm.repeated_passages import remove_repeated_passages
from moodwire.llm.suffix_sort import PADDING, blind_trie_ranks, suffix_ranks
from tests.comparison import assert_same_rows
from tests.llm import prose

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9]), max_size=40
).map(b"".join)


def brute_force_deduplicate(rows, window=50):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_passage = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_passage.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_passage[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@given(SHORT_BYTE_STRINGS, st.sampled_from([7, 28]), st.sampled_from([20, 1000]))
def test_deep_shallow_suffix_sort_matches_builtin_sort(text, shallow_depth, max_length):
    starts = np.arange(len(text))
    suffixes = [text[start : start + max_length] for start in starts]
    ranks = suffix_ranks(
        text + bytes(PADDING),
        starts,
        np.minimum(starts + max_length, len(text)),
        starts * 0,
        shallow_depth,
    )
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))


@given(st.lists(SHORT_BYTE_STRINGS, min_size=1))
def test_blind_trie_ranks_match_builtin_sort(strings):
    assert blind_trie_ranks(strings) == list(map(sorted(strings).index, strings))


def test_handles_window_boundaries_and_edge_case_rows(documents):
    passage = "".join(random.Random(0).choices("abcdefgh", k=120))
    texts = [
        passage,
        f"<{passage[:50]}>",
        f"<{passage[:49]}>",
        passage[:60] * 2,
        passage[:30],
        passage[30:60],
    ]
    texts += [
        "x" * 500,
        "x" * 51,
        "é" * 24 + "xä",
        "é" * 24 + "xö",
        prose.text(9003, 30),
        prose.text(9004, 30),
    ]
    rows = [*enumerate(texts), *prose.make_edge_case_documents()]
    assert_same_rows(
        remove_repeated_passages(documents(rows)), list(brute_force_deduplicate(rows))
    )
    assert remove_repeated_passages(documents([])).collect() == []


@pytest.mark.parametrize(
    ("window", "bucket_bytes"),
    [(50, 1 << 20), (20, 2_000)],
    ids=["one hop", "three hops"],
)
def test_deduplication_with_skewed_anchors_matches_brute_force(
    documents, monkeypatch, window, bucket_bytes
):
    monkeypatch.setattr("moodwire.llm.routes.MAX_FAN_OUT", 8)
    rng = random.Random(window)

    def make_context():
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    rows = [
        (
            doc_id,
            f"{make_context()} the very same phrase is in every document {make_context()}",
        )
        for doc_id in range(3000)
    ]
    assert len(repeated_passages._find_hot_anchors(documents(rows), window, 200_000, 8))
    assert_same_rows(
        remove_repeated_passages(documents(rows), window, bucket_bytes),
        list(brute_force_deduplicate(rows, window)),
    )


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    rows = brute_force_deduplicate(
        prose.read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (n, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for n, size, spans, deduped in rows
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
