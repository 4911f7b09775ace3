"""Count greedy word pieces in linear time without materializing them (LinMaxMatch; Song et al., 2021).

Greedy longest-match-first tokenization rescans characters. Here the vocabulary is a trie in which every node stores
how to handle a mismatch on the next character: the number of completed pieces, and a failure link to the node for the
remaining suffix. This avoids backtracking over the input.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession

from moodwire import runtime
from moodwire.llm import blocks
from moodwire.llm.words import split_on_ascii_whitespace, expand_tokens

_UNMATCHED, _WORD_START, _INSIDE_WORD = 0, 1, 2

# Prefixes that mark word-initial pieces (SentencePiece) and continuation pieces (WordPiece).
_SENTENCEPIECE_START, _WORDPIECE_CONTINUATION = "▁", "##"
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class PieceAutomaton:
    """A vocabulary trie with a failure link and a failure pop count for every node."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.children: list[dict[str, int]] = [{}, {}, {}]
        terminal_nodes = set()
        for root, pieces in (_WORD_START, initial_pieces), (
            _INSIDE_WORD,
            continuation_pieces,
        ):
            for piece in pieces:
                node = root
                for character in piece:
                    node = self.children[node].setdefault(character, len(self.children))
                    if node == len(self.children):
                        self.children.append({})
                terminal_nodes.add(node)
        self.failure, self.popped = _build_failure_links(self.children, terminal_nodes)

    @classmethod
    def from_file(cls, path: str) -> PieceAutomaton:
        """Read a SentencePiece ``.model``, a WordPiece ``tokenizer.json``, or a ``vocab.txt`` of one piece a line."""
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            special_checks = model.is_unknown, model.is_control, model.is_byte
            pieces = [
                model.id_to_piece(i)
                for i in range(len(model))
                if not any(check(i) for check in special_checks)
            ]
            return cls(*_split_pieces_by_marker(pieces, _SENTENCEPIECE_START))
        content = Path(path).read_text(encoding="utf-8")
        pieces = (
            list(json.loads(content)["model"]["vocab"])
            if path.endswith(".json")
            else content.split()
        )
        continuation_pieces, initial_pieces = _split_pieces_by_marker(
            pieces, _WORDPIECE_CONTINUATION
        )
        return cls(initial_pieces, continuation_pieces)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        children = self.children
        node = _WORD_START
        n_pieces = 0
        for character in word:
            while character not in children[node]:
                if node == _UNMATCHED:
                    return 0
                node, n_pieces = self.failure[node], n_pieces + self.popped[node]
            node = children[node][character]
        while node not in (_INSIDE_WORD, _UNMATCHED):
            node, n_pieces = self.failure[node], n_pieces + self.popped[node]
        return n_pieces if node == _INSIDE_WORD else 0

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        words = split_on_ascii_whitespace(texts)
        padded_entries = pc.replace_substring_regex(
            words.vocabulary, r"([\pP\pS\p{Han}])", r" \1 "
        )
        words = expand_tokens(words, pc.utf8_split_whitespace(padded_entries))
        counts = np.fromiter(map(self.count, words.vocabulary.to_pylist()), np.int64)
        columns = (
            words.sizes,
            words.sums(np.maximum(counts, 1)),
            words.sums(counts == 0),
        )
        return pa.StructArray.from_arrays(columns, _COUNT_COLUMNS)


def _split_pieces_by_marker(
    pieces: list[str], marker: str
) -> tuple[list[str], list[str]]:
    marked = [
        piece.removeprefix(marker) for piece in pieces if piece.startswith(marker)
    ]
    return marked, [piece for piece in pieces if not piece.startswith(marker)]


def _build_failure_links(
    children: list[dict[str, int]], terminal_nodes: set[int]
) -> tuple[list[int], list[int]]:
    """Compute links and pop counts by BFS. Terminal nodes pop one piece; others follow the parent's links to a match."""
    failure_links = [_UNMATCHED] * len(children)
    pop_counts = [0] * len(children)
    if _WORD_START in terminal_nodes:
        # The bare word-start marker is a piece, so emit it and continue if no longer initial piece matches.
        failure_links[_WORD_START], pop_counts[_WORD_START] = _INSIDE_WORD, 1
    queue = deque([_WORD_START, _INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for character, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _INSIDE_WORD, 1
                continue
            fallback, pop_counts[node] = failure_links[parent], pop_counts[parent]
            while fallback != _UNMATCHED and character not in children[fallback]:
                fallback, pop_counts[node] = (
                    failure_links[fallback],
                    pop_counts[node] + pop_counts[fallback],
                )
            failure_links[node] = children[fallback].get(character, _UNMATCHED)
    return failure_links, pop_counts


def piece_counts(text: Column | str, automaton: PieceAutomaton) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown``.

    Text is split on whitespace, and each punctuation mark, symbol and Han character is a separate word. Case is
    preserved. A word that cannot be tokenized greedily counts as one unknown token. There is no maximum word length.
    """
    broadcast_automaton = SparkSession.active().sparkContext.broadcast(automaton)
    result_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return blocks.map_texts(
        text, lambda texts: broadcast_automaton.value.count_texts(texts), result_schema
    )


def count_word_pieces(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id`` and the ``piece_counts`` fields for each row's ``text``.

    Null or blank text yields zero counts. Duplicate rows and rows with a null id are counted normally.
    """
    texts = runtime.spread(docs.select("doc_id", "text"))
    return texts.select(
        "doc_id", piece_counts("text", automaton).alias("counts")
    ).select("doc_id", "counts.*")
