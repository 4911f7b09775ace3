from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from moodwire.functions import text
from tests import brute_force

EXPECTED_TOKENS = {
    "Sooo GOOD!!! #Happy @bob http://x.example": ["so", "god", "hapy"],
    "what?! wait...": ["what?", "wait"],
    "(@bob) #http2 httpd": ["(@bob", "htp2"],
    "a#a nice😀day 😀": ["a", "niceday"],
    "one.\ntwo @x\nthree": ["one\ntwo"],
    "  a   b\t": ["a", "b"],
    "2000 $5 :) :D <3": ["20", "$5", ":", ":d", "<3"],
    "don't, stop": ["don't", "stop"],
    "𝑥𝑥 xx": ["𝑥𝑥", "x"],
    "ΟΔΟΣ İ": ["οδος", "i\u0307"],
    "end.\u2028 mid.\u2028dle": ["end\u2028", "mid.\u2028dle"],
    "@a \tb\t @c": ["\tb\t"],
    "o" * 200_000: ["o"],
    "": [],
    None: [],
}

_TEXT_FRAGMENTS = [
    *"aAb1 .!?'#@_é…$\t\n\r\x00\x0b\x85\xa0\u2028\u200d\ufe0f☕😀𝑥",
    "http",
    "HTTP",
    "  ",
]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join)


def apply(frame, transform, texts):
    df = frame([(raw,) for raw in texts], "raw string")
    return [row[0] for row in df.select(transform(col("raw"))).collect()]


def test_tokenize_returns_expected_tokens(frame):
    assert apply(frame, text.tokenize, EXPECTED_TOKENS) == list(
        EXPECTED_TOKENS.values()
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=40, max_size=80))
def test_tokenize_matches_per_token_reference_implementation(frame, texts):
    assert apply(frame, text.tokenize, texts) == [
        brute_force.tokens(raw) for raw in texts
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=40, max_size=80))
def test_collapse_repeats_is_idempotent(frame, texts):
    collapsed = apply(frame, text.collapse_repeats, texts)
    assert apply(frame, text.collapse_repeats, collapsed) == collapsed


def test_bigrams_require_at_least_two_tokens(frame):
    actual = apply(
        frame, lambda raw: text.bigrams(text.tokenize(raw)), ["", "x", "x y z"]
    )
    assert actual == [[], [], ["x y", "y z"]]


def test_tags_match_at_word_start_and_are_deduplicated(frame):
    actual = apply(
        frame, text.tags, ["#Ferry #ferry!\n@Ferry a#b 😀#d (#c) # #été_2#x"]
    )
    assert actual == [["#ferry", "@ferry", "#été_2"]]
