"""Normalization and tokenization of post text. Training and scoring apply the same steps, in this order.

Tokens are delimited by U+0020 only, so each normalization step runs on the whole text and splitting happens last.
Each step then costs one pass in generated code instead of one interpreted call per token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

# Tokens with these prefixes are dropped entirely.
MENTION_PREFIX = "@"
LINK_PREFIX = "http"

# Pictographs, symbols and dingbats, arrows and shapes, then the variation selector, zero-width joiner and keycap.
EMOJI = r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}\x{200D}\x{20E3}"

_PADDING = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"
_REPEATED_CHARACTER = r"([\x{0}-\x{FFFF}])\1++"
_TRAILING_PUNCTUATION = r"\p{P}(?=[\t-\r]|[\x{85}\x{2028}\x{2029}]?(?![^ ]))"
_TAG = r"[#@](?<![^\x00-\x20][#@])[\p{L}\p{Nd}_]++"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces and control characters. Null becomes an empty string."""
    raw = null_to_empty(text)
    is_padded = least(F.ascii(raw), F.ascii(substring(raw, -1, 1))) <= ord(" ")
    return lower(when(is_padded, regexp_replace(raw, _PADDING, "")).otherwise(raw))


def drop_tokens(text: Column, *prefixes: str, ignore_case: bool = False) -> Column:
    """Remove tokens that start with any of the prefixes."""
    prefix_pattern = "|".join(rf"\Q{prefix}\E" for prefix in prefixes)
    flags = "i" if ignore_case else ""
    return ltrim(
        regexp_replace(
            concat(lit(" "), text), f" (?{flags}:{prefix_pattern})[^ ]*+", ""
        )
    )


def strip_emoji(text: Column) -> Column:
    """Remove emoji without inserting a space. The leading range rejects ordinary letters in a single comparison."""
    return regexp_replace(text, rf"[\x{{200D}}-\x{{1FAFF}}&&[{EMOJI}]]", "")


def strip_hash_marks(text: Column) -> Column:
    """Remove ``#`` characters so that hashtags become ordinary words."""
    return replace(text, lit("#"))


def collapse_repeats(text: Column) -> Column:
    """Collapse consecutive repeats of any character below U+10000, so that ``sooo`` normalizes to ``so``."""
    return regexp_replace(text, _REPEATED_CHARACTER, "$1")


def strip_trailing_punctuation(text: Column) -> Column:
    """Remove a single punctuation mark from the end of each token or line: ``why?!`` becomes ``why?``."""
    return regexp_replace(text, _TRAILING_PUNCTUATION, "")


def split_tokens(text: Column) -> Column:
    """Split on spaces. Tabs and line breaks are not delimiters."""
    return split(text, " ")


def drop_empty_tokens(tokens: Column) -> Column:
    return array_remove(tokens, "")


def tokenize(text: Column | str) -> Column:
    """Return the normalized tokens of a text, preserving order and duplicates. Never returns null."""
    words = drop_tokens(lower_trim(text), MENTION_PREFIX, LINK_PREFIX)
    is_ascii = length(text) == octet_length(text)
    words = strip_hash_marks(when(is_ascii, words).otherwise(strip_emoji(words)))
    cleaned = strip_trailing_punctuation(collapse_repeats(words))
    return drop_empty_tokens(split_tokens(cleaned))


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    n_pairs = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_pairs),
        F.slice(tokens, 2, n_pairs),
        lambda a, b: concat_ws(" ", a, b),
    )


def tags(text: Column | str) -> Column:
    """Extract the distinct hashtags and mentions from raw text, lowercased and with their ``#`` or ``@`` prefix."""
    return array_distinct(
        transform(regexp_extract_all(text, lit(_TAG), 0), lambda tag: lower(tag))
    )
