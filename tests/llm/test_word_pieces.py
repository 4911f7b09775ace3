from __future__ import annotations

import regex
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from moodwire.llm import queries
from moodwire.llm.tables import tokenizer_file
from moodwire.llm.word_pieces import PieceAutomaton, count_word_pieces
from tests.comparison import assert_same_rows
from tests.llm import prose

VOCABULARY = tokenizer_file(queries.COUNTING_VOCABULARY)
PIECES = st.sets(st.text("ab😀", min_size=1, max_size=5), max_size=14)


def count_tokens_greedily(word, initial_pieces, continuation_pieces):
    count, pieces = 0, initial_pieces
    while word:
        longest = max(
            (piece for piece in pieces if word.startswith(piece)), key=len, default=None
        )
        if longest is None:
            return 0
        count, word, pieces = count + 1, word[len(longest) :], continuation_pieces
    return count


def reference_token_counts(rows):
    """Yield reference counts by fully tokenizing each document with the tokenizers library."""
    source = sentencepiece.SentencePieceProcessor(model_file=VOCABULARY)
    pieces = [
        "[UNK]",
        *(
            p if p[0] == "▁" else f"##{p}"
            for p in map(source.id_to_piece, range(len(source)))
        ),
    ]
    model = WordPiece(
        {piece: n for n, piece in enumerate(pieces)},
        unk_token="[UNK]",
        max_input_chars_per_word=10**6,
    )
    for doc_id, text in rows:
        words = regex.findall(r"[\pP\pS\p{Han}]|[^\s\pP\pS\p{Han}]+", text or "")
        ids = [token.id for word in words for token in model.tokenize(f"▁{word}")]
        yield doc_id, len(words), len(ids), ids.count(0)


@given(
    PIECES, PIECES, st.booleans(), st.lists(st.text("ab😀", min_size=1, max_size=14))
)
def test_automaton_counts_match_greedy_tokenization(
    initial, continuation, include_alphabet, words
):
    if include_alphabet:
        initial, continuation = initial | set("ab"), continuation | set("ab😀")
    assert list(map(PieceAutomaton(initial, continuation).count, words)) == [
        count_tokens_greedily(word, initial, continuation) for word in words
    ]


@given(PIECES, PIECES, st.lists(st.text("ab😀", min_size=1, max_size=14)))
def test_standalone_word_start_marker_is_shortest_initial_piece(
    initial, continuation, words
):
    initial, continuation = initial | {""}, continuation | set("ab")
    assert list(map(PieceAutomaton(initial, continuation).count, words)) == [
        count_tokens_greedily(word, initial, continuation) for word in words
    ]


def test_number_splits_into_word_start_marker_and_digits():
    pieces = sentencepiece.SentencePieceProcessor(model_file=VOCABULARY).encode("2024")
    assert PieceAutomaton.from_file(VOCABULARY).count("2024") == len(pieces) == 5


def test_worst_case_greedy_input_is_counted_in_single_pass():
    assert (
        PieceAutomaton(["a"], ["a", "a" * 5000 + "b"]).count("a" * 2_000_000)
        == 2_000_000
    )


def test_loads_both_word_piece_file_formats(tmp_path):
    pieces = ["[UNK]", "un", "##believ", "##able", "able"]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    Tokenizer(WordPiece({piece: n for n, piece in enumerate(pieces)})).save(
        str(tmp_path / "tokenizer.json")
    )
    for name in ("vocab.txt", "tokenizer.json"):
        automaton = PieceAutomaton.from_file(str(tmp_path / name))
        assert list(map(automaton.count, ["unbelievable", "able", "ableun"])) == [
            3,
            1,
            0,
        ]


def test_handles_edge_case_rows_and_empty_table(documents):
    rows = [*prose.make_edge_case_documents(), (1, "internation" * 60)]
    automaton = PieceAutomaton.from_file(VOCABULARY)
    assert_same_rows(
        count_word_pieces(documents(rows), automaton),
        list(reference_token_counts(rows)),
    )
    assert count_word_pieces(documents([]), automaton).collect() == []


def test_sample_counts_match_tokenizers_library(spark, sample_dir):
    expected = list(
        reference_token_counts(
            prose.read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
    assert_same_rows(queries.word_piece_counts(spark, sample_dir), expected)
