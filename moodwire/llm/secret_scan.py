"""Detect and mask credentials in text.

Three regex patterns catch the obvious cases. The text is also lexed into names and literals (see ``assignments``), and
each literal is scored by the most sensitive name it flows into. This detects secrets that no pattern over the literal
or its line could match, such as ``seed = "x9!fQ2vLp0"`` followed later by ``db_password = seed``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from moodwire import runtime
from moodwire.llm import arrays, blocks
from moodwire.llm.assignments import Token, weighted_literals

MIN_SCORE = 0.5
MASK = "[REDACTED]"

# Maps each kind to its regex and the minimum length of the "secret" capture group.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(?P<secret>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<secret>[0-9a-f]{24,})"), 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
LITERAL = "literal"
KINDS = (*PATTERN_KINDS, LITERAL)

# Every pattern and assignment form requires one of these, so other texts skip conversion from Arrow to Python.
_PREFILTER_PATTERN = r"[:=(<]|--|define|ENV|AKIA|[0-9a-f]{24}"

# How strongly a word, or pair of adjacent words, in a name indicates that it holds a credential.
_NAME_WEIGHTS = {
    **dict.fromkeys(
        "password passwd passphrase secret apikey privatekey accesskey signingkey masterkey".split(),
        1.0,
    ),
    **dict.fromkeys(
        "token credential credentials pwd bearer authorization encryptionkey licensekey".split(),
        0.9,
    ),
    **dict.fromkeys("pass pw auth jwt dsn connectionstring sessionid".split(), 0.7),
    **dict.fromkeys("key salt signature".split(), 0.55),
}
# Words that mark a name as credential metadata rather than a secret, as in "password_file" or "public_key".
_METADATA_WORDS = frozenset(
    "algorithm count dir endpoint env error expiry field file format header hint label length limit message name path "
    "pattern policy prompt public regex size timeout type uri url".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"^(?:<.*>|\[.*\]|none|null|nil|true|false|undefined)$"
    r"|change.?me|example|placeholder|redacted|your[ _-]|(?-i:xxxx|XXXX)|\bxxx\b|\*\*\*",
    re.IGNORECASE,
)
# Literals with at least this much total Shannon entropy get the full entropy score.
_FULL_SCORE_ENTROPY_BITS = 32


class Finding(NamedTuple):
    """A detected secret at code point offsets ``[start, end)``. Literal findings include the name that triggered them.

    A pattern match starts ``prefix_length`` code points before its secret, e.g. at the keyword in ``token = "``.
    """

    kind: str
    start: int
    end: int
    score: float = 1.0
    name: str | None = None
    prefix_length: int = 0


_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, score: double, name: string, prefix_length: int>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(
            Finding._fields,
            (
                pa.string(),
                pa.int32(),
                pa.int32(),
                pa.float64(),
                pa.string(),
                pa.int32(),
            ),
        )
    )
)


@lru_cache(maxsize=4096)
def name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    return max(
        _NAME_WEIGHTS.get(word, 0.0)
        for word in (*words, *map("".join, pairwise(words)))
    )


def literal_plausibility(literal: Token) -> float:
    """Score a literal from 0 (placeholder) to 1 (random string).

    Phrases and unquoted plain words are penalised because they are usually prose or code.
    """
    text = literal.text
    if _PLACEHOLDER.search(text):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(text) / count) for count in Counter(text).values()
    )
    is_phrase = 2 * sum(
        len(line) for line in text.splitlines() if line.strip().count(" ") > 1
    ) > len(text)
    is_prose_or_code = is_phrase or (
        literal.kind == "word" and re.fullmatch(r"(?:[^\W\d]|[.!?-])+", text)
    )
    return min(1.0, entropy_bits / _FULL_SCORE_ENTROPY_BITS) * (
        0.45 if is_prose_or_code else 1.0
    )


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span("secret")
            if end - start >= min_length:
                yield Finding(kind, start, end, prefix_length=start - match.start())


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return all pattern matches plus any other literals scoring at least ``min_score``, sorted by start and kind."""
    findings = list(_find_pattern_matches(text))
    matched_spans = {(finding.start, finding.end) for finding in findings}
    for literal, name, sensitivity in weighted_literals(text, name_sensitivity):
        score = sensitivity * literal_plausibility(literal)
        if score >= min_score and (literal.start, literal.end) not in matched_spans:
            findings.append(Finding(LITERAL, literal.start, literal.end, score, name))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_secrets_in_block(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py(), min_score) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]


def secret_findings(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return an array column of ``Finding`` structs for ``text``. Findings of different kinds may overlap."""

    def scan_block(texts: pa.Array) -> pa.Array:
        return pa.array(_find_secrets_in_block(texts, min_score), _FINDINGS_ARROW_TYPE)

    return blocks.map_texts(text, scan_block, _FINDINGS_TYPE)


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the ``findings`` for each row of ``doc_id`` and ``text``.

    Null or empty texts have no findings. Duplicate rows and rows with a null id are scanned like any other.
    """
    texts = runtime.spread(docs.select("doc_id", "text"))
    return texts.select("doc_id", secret_findings("text", min_score).alias("findings"))


def masked_text(
    text: Column | str, min_score: float = MIN_SCORE, mask: str = MASK
) -> Column:
    """Return ``text`` with each merged span of findings replaced by ``mask``, or null if it contains no secrets."""

    def redact(text: str, findings: list[Finding]) -> str:
        starts, ends = arrays.merge_intervals(
            *np.array([(finding.start, finding.end) for finding in findings]).T
        )
        return mask.join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )

    def mask_block(texts: pa.Array) -> pa.Array:
        scan_results = zip(texts, _find_secrets_in_block(texts, min_score))
        return pa.array(
            [
                redact(text.as_py(), findings) if findings else None
                for text, findings in scan_results
            ],
            pa.string(),
        )

    return blocks.map_texts(text, mask_block, "string")
