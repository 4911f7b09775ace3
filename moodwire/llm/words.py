"""Dictionary-encode the words in a block of texts, so that expensive operations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from moodwire.llm.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode one token list per text, dropping empty strings."""
        tokens = token_lists.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = pc.dictionary_encode(
            tokens if is_non_empty.all() else tokens.filter(is_non_empty)
        )
        n_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - n_empty_before
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_run_ids(self.sizes)

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, one integer per vocabulary entry, over the words of each text."""
        return np.diff(sizes_to_offsets(entry_values[self.codes])[self.offsets])

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each use of entry ``j`` with ``values[offsets[j]:offsets[j + 1]]``; return values and text offsets."""
        sizes = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], sizes)],
            sizes_to_offsets(sizes)[self.offsets],
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def split_on_ascii_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the tokens."""
    return TokenizedTexts.from_lists(pc.ascii_split_whitespace(texts))


def expand_tokens(
    words: TokenizedTexts, subtoken_lists: pa.ListArray
) -> TokenizedTexts:
    """Replace every word with the subtokens of its vocabulary entry."""
    subtokens = TokenizedTexts.from_lists(subtoken_lists)
    return TokenizedTexts(
        subtokens.vocabulary, *words.expand(subtokens.codes, subtokens.offsets)
    )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Split texts on Unicode whitespace and lowercase the tokens."""
    words = split_on_ascii_whitespace(texts)
    return expand_tokens(
        words, pc.utf8_split_whitespace(pc.utf8_lower(words.vocabulary))
    )


def tokenize_alphanumeric(texts: pa.Array, marks: str = "") -> TokenizedTexts:
    """Extract lowercase alphanumeric tokens. Characters in ``marks`` become separate tokens; the rest are dropped."""
    words = split_on_ascii_whitespace(texts)
    entries = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), rf"[^\pL\pN\pM{marks}]+", " "
    )
    entries = pc.replace_substring_regex(
        entries, f"([{_UNSPACED_SCRIPTS}{marks}])", r" \1 "
    )
    return expand_tokens(words, pc.ascii_split_whitespace(entries))
