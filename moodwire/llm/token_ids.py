"""Encode texts as token ids, tokenizing each distinct word only once when the tokenizer allows it."""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moodwire.llm import arrays
from moodwire.llm.words import split_on_ascii_whitespace, hash_strings

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 64 << 20

_PROBE_TEXT = "One  two\tthree's,\n\nfour! 55\r\nsIx?!\x0bÉté\x0c."
# Latin letters, and the punctuation that can follow a word in a sentence.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_CLOSING_MARKS = ".,;:!?"


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that discards whitespace encodes each word independently. In that case, per-word ids are kept in a
    bounded cache and most of a block skips the tokenizer entirely. Any other tokenizer is called on whole texts.

    Normalization and pre-tokenization cost more than the vocabulary lookup itself, so the normalized form of each Latin
    letter is precomputed, and words made of those letters are passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._ids_of_marks = lru_cache(maxsize=1024)(self._ids)
        self._spellings = self._letter_spellings()
        self._plain_letters = frozenset(map(chr, self._spellings))
        self.is_word_wise = self._ids(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids_of_word, _PROBE_TEXT.split()))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.is_word_wise:
            ids = [
                np.array(self._ids(text), dtype=ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids), arrays.sizes_to_offsets(list(map(len, ids)))
        words = split_on_ascii_whitespace(texts)
        cache_indices = self._remember(words.vocabulary)
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        return words.expand(
            self._word_ids[arrays.concat_ranges(starts, sizes)],
            arrays.sizes_to_offsets(sizes),
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_word(self, word: str) -> list[int]:
        letters = word.rstrip(_CLOSING_MARKS)
        if not letters or not self._plain_letters.issuperset(letters):
            return self._ids(word)
        tokens = self.tokenizer.model.tokenize(letters.translate(self._spellings))
        return [token.id for token in tokens] + self._ids_of_marks(word[len(letters) :])

    def _letter_spellings(self) -> dict[int, str]:
        """Map letters that never split a word to their normalized forms. Empty if an added token could match a word."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or not all(
            token.content.strip(_LETTERS + _CLOSING_MARKS) for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        normalized_forms = {
            letter: "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if form and pre_tokenize(f"a{letter}a") == [f"a{form}a"]
        }

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), np.zeros(
            0, dtype=ID_TYPE
        )
        self._offsets = np.zeros(1, dtype=np.int64)
        self._sorted_hashes, self._numbers_by_hash = np.zeros(
            0, dtype=np.uint64
        ), np.zeros(0, dtype=np.int32)

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if (
            self._words.nbytes + self._word_ids.nbytes + self._offsets.nbytes
            > MAX_REMEMBERED_BYTES
        ):
            self._forget()
        hashes = hash_strings(vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        if len(self._words):
            cache_indices[order] = self._numbers_by_hash.take(positions, mode="clip")
            cache_indices[
                pc.not_equal(self._words.take(cache_indices), vocabulary).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        misses = order[cache_indices[order] < 0]
        positions = positions[cache_indices[order] < 0]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._sorted_hashes = np.insert(self._sorted_hashes, positions, hashes[misses])
        self._numbers_by_hash = np.insert(
            self._numbers_by_hash, positions, cache_indices[misses]
        )

        new_words = vocabulary.take(misses)
        ids, ends = array("I"), array("q")
        for word in new_words.to_pylist():
            ids.extend(self._ids_of_word(word))
            ends.append(len(ids))
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.append(self._offsets, len(self._word_ids) + np.asarray(ends))
        self._word_ids = np.append(self._word_ids, np.asarray(ids, dtype=ID_TYPE))
        return cache_indices


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TokenEncoder:
    """Return the process-wide encoder, so that all tasks in the process reuse its cache."""
    return TokenEncoder(definition)
