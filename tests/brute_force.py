"""Pure-Python reference implementations of tokenization, feature hashing and scoring."""

from __future__ import annotations

import math
import struct
import unicodedata
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

_EMOJI_RANGES = ((0x1F000, 0x1FAFF), (0x2600, 0x27BF), (0x2B00, 0x2BFF))
_MASK = 0xFFFFFFFF


def _is_deleted(character: str) -> bool:
    return character in "#\ufe0f\u200d\u20e3" or any(
        low <= ord(character) <= high for low, high in _EMOJI_RANGES
    )


def _is_trailing_punctuation(character: str, suffix: str) -> bool:
    at_boundary = (
        suffix in ("", "\x85", "\u2028", "\u2029") or "\t" <= suffix[0] <= "\r"
    )
    return at_boundary and unicodedata.category(character).startswith("P")


def _clean_token(word: str) -> str:
    runs = groupby(character for character in word if not _is_deleted(character))
    collapsed = "".join(
        character if ord(character) < 0x10000 else "".join(run)
        for character, run in runs
    )
    return "".join(
        c
        for i, c in enumerate(collapsed)
        if not _is_trailing_punctuation(c, collapsed[i + 1 :])
    )


def tokens(text: str | None) -> list[str]:
    words = (text or "").lower().strip("".join(map(chr, range(0x21)))).split(" ")
    return [
        token
        for word in words
        if not word.startswith(("@", "http")) and (token := _clean_token(word))
    ]


def bucket(term: str) -> int:
    def rotate_left(value: int, bits: int) -> int:
        value &= _MASK
        return (value << bits | value >> (32 - bits)) & _MASK

    data = term.encode()
    state = 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        ) & _MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _MASK
    return state % 2**18


def scores(
    texts: Sequence[str | None],
    weights: Mapping[int, float],
    stop_words: Collection[str],
) -> list[float]:
    """Score each text, with IDF computed over all of ``texts``."""
    rows = [
        [bucket(token) for token in tokens(text) if token not in stop_words]
        for text in texts
    ]
    doc_freq = Counter(b for row in rows for b in set(row))
    return [
        math.fsum(
            weights.get(b, 0) * math.log((len(rows) + 1) / (doc_freq[b] + 1))
            for b in row
        )
        for row in rows
    ]


def sentiment(score: float) -> str:
    return "Positive" if score > 0.3 else "Neutral" if score >= -0.2 else "Negative"
