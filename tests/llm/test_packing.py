from __future__ import annotations

import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodwire.llm import queries
from moodwire.llm.hilbert import hilbert_keys
from moodwire.llm.packing import assemble_sequences, pack_documents
from moodwire.llm.tables import tokenizer_file
from moodwire.llm.token_ids import TokenEncoder
from tests.comparison import assert_same_rows
from tests.llm import prose

TOKENIZER = tokenizer_file(queries.PACKING_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    *"'s ' ΟΣ İ Ǆß Word . ?! <|endoftext|>".split(),
]


def encode_texts(texts):
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], dtype="<u4") for encoding in encodings]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    encoder = TokenEncoder(
        Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    )
    assert encoder.is_word_wise == request.param.startswith("word")
    return encoder


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    texts = pa.array([prose.text(1, 6000)])
    before = encoder.encode(texts)[0]
    monkeypatch.setattr("moodwire.llm.token_ids.MAX_REMEMBERED_BYTES", 0)
    assert np.array_equal(encoder.encode(texts)[0], before)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packing_groups_documents_by_topic(documents):
    topics = [prose.words(topic, 12) for topic in range(4)]
    rows = [
        (n, " ".join(random.Random(n).choices(topics[n % 4], k=300)))
        for n in range(200)
    ]
    pieces = (
        pack_documents(documents(rows), TOKENIZER, 1)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert (
        sum(a.doc_id % 4 == b.doc_id % 4 for a, b in itertools.pairwise(pieces)) >= 180
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(documents, monkeypatch):
    rows = [
        *prose.make_edge_case_documents(),
        *((n, "the same text") for n in range(30)),
    ]
    pieces = pack_documents(documents(rows), TOKENIZER, 1, sequence_length=64)
    sequences = assemble_sequences(pieces).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.length for row in sequences[:-1]} == {64}
    ordered_doc_ids = [
        row.doc_id
        for row in pieces.filter("start = 0").orderBy("curve_key", "doc_id").collect()
    ]
    assert len(ordered_doc_ids) == len(rows)
    assert b"".join(row.ids for row in sequences) == b"".join(
        encode_texts(map(dict(rows).get, ordered_doc_ids))
    )

    monkeypatch.setattr("moodwire.llm.packing.DOCS_PER_RANGE", 5)
    assert_same_rows(
        pack_documents(documents(rows[::-1]), TOKENIZER, 1, sequence_length=64), pieces
    )
    assert pack_documents(documents([]), TOKENIZER, 1).collect() == []


def test_every_sample_token_is_packed_exactly_once(spark, sample_dir):
    texts = dict(prose.read_table_rows(sample_dir, "documents", "doc_id", "text"))
    ids = dict(zip(texts, encode_texts(texts.values())))
    packed_counts = dict.fromkeys(texts, 0)
    position = 0
    for piece in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
