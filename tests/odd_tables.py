"""Edge-case rows for every input table. All rows, including malformed ones, are synthetic test data."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodwire.sources.tables import SCHEMAS
from tests.examples import Post, at, post

HOUR, DAY = 3_600, 86_400
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)

TEXTS = [
    None,
    "",
    " \t\n ",
    "the the the",
    "\x01 GREAT\tday.\r\nterrible!!! night \x1f",
    "@only http://links.example (@not) #http2 ###",
    "love love love love 😀😀 lo😀ve 1\ufe0f\u20e3 𝑥𝑥",
    "awful.\u2028 awful.\u2028x hate!\x85",
    'she said "wonderful", \\ don’t “quote” me…',
    "#Tag #tag @Tag\n#été_2 a#b #",
    "rt lovely",
    " RT terrible",
    "great terrible day " * 3_000,
]

_NEGATIVE_TEXTS = [
    "hate awful terrible",
    "sad broken bad",
    "worst horrible boring",
    "ugly useless annoying",
    "hate sad worst",
]


def _posts() -> list[tuple]:
    rows = [
        post(-k, 4 * DAY + k / 2, text, is_retweet=None, author_id=k % 3 or None)
        for k, text in enumerate(TEXTS)
    ]
    rows += [post(-100, 4 * DAY + 14.999_999, "i love this wonderful great day")] * 3
    rows += [
        post(-101, 100, "first seen in French", lang="fr"),
        post(-101, 3 * DAY, "then in English"),
        post(-102, 200, "love it", lang=None),
        post(-103, 200, "RTs are dropped"),
        post(-104, 200, "passed on", is_retweet=True, retweet_of=-100),
        post(-104, 900, "passed on", is_retweet=True, retweet_of=-100),
        post(-105, 2 * HOUR, "just in time", created_at=at(HOUR)),
        post(-106, 2 * HOUR + 0.000_001, "just too late", created_at=at(HOUR)),
        post(-107, 2 * HOUR, "from the future", created_at=at(40 * DAY)),
        post(-108, 36.5 * HOUR - 0.000_001, "great last word of the old model"),
        post(-109, 36.5 * HOUR, "great first word of the new model"),
        Post(-(2**63), BEFORE_1970, BEFORE_1970, text="love great wonderful happy"),
        Post(2**63 - 1, BEFORE_1970, text="hate awful terrible sad"),
    ]
    # Five-minute windows of negative posts on both sides of midnight, then one more after a gap.
    for window in (-2, -1, 0, 2):
        start = 3 * DAY + 18 * HOUR + 300 * window
        rows += [
            post(-1000 + 20 * window + k, start + k, f"{text} " * 3)
            for k, text in enumerate(_NEGATIVE_TEXTS * 2)
        ]
    return rows


def _feed_lines() -> list[tuple]:
    valid = {
        "id": 2**63 - 1,
        "text": "love été great wonderful 😀",
        "lang": "en",
        "user": {"id": 7},
    }
    messages = [
        valid,
        valid,
        {
            **valid,
            "text": "hate awful terrible sad",
            "created_at": "Mon Mar 10 08:00:02 +0200 2025",
        },
        {**valid, "id": 2**63},
        {**valid, "id": 1.5},
        {**valid, "id": "5"},
        {**valid, "text": 5},
        {
            **valid,
            "text": "",
            "lang": 5,
            "user": {"id": "7"},
            "created_at": "yesterday",
        },
        {**valid, "user": [7], "retweeted_status": False, "created_at": 5},
        {**valid, "id": -3, "text": "x", "retweeted_status": None},
        {"retweeted_status": valid},
        {},
        [valid],
    ]
    payloads = [json.dumps(message) for message in messages]
    payloads += ["", " \t", "null", "{", f"{payloads[0]} {{}}", f" {payloads[0]}\r"]
    return [
        (-1 - k, at(4 * DAY + k / 2), payload) for k, payload in enumerate(payloads)
    ]


def _corpus() -> list[tuple]:
    rows = [
        (
            subset,
            label,
            None,
            None if k % 4 == 0 else at(-50 * DAY),
            [None, "", "x"][k % 3],
            None,
            text,
        )
        for k, text in enumerate(TEXTS[:-1])
        for subset in ("train", "test")
        for label in (0, 4, 4, 2, None)
    ]
    return [(-1 - k, *row) for k, row in enumerate(rows)]


def _corpus_lines() -> list[tuple]:
    files = {
        "quoted.csv": [
            '"content","sentiment"',
            '"a ""fine"", day","4"',
            ",0",
            '"",4',
            "back\\slash\\,0",
            'ba"d,4',
            '"open,4',
            '"a"b,4',
            " spaced , 4",
            "x,04",
            "x,4,",
            "",
            "content,sentiment",
        ],
        "twice.csv.gz": ["sentiment,content,content", "4,a,b"],
        "cased.csv": ["Sentiment,content", "4,a"],
        "broken.csv": ['sentiment,content,"x', "4,a,b"],
        "only-header.csv": ["sentiment,content"],
        "headless.csv": [None, "sentiment,content", "4,a"],
    }
    rows = [
        (name, "train", n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return [(-1 - k, *row) for k, row in enumerate(rows) if row[-1] is not None]


def _store_exports() -> list[tuple]:
    hour = {
        "hour": 5,
        "stats": {"numberOfClassifiedTweets": 3, "numberOfPositiveTweets": None},
    }
    documents = [
        {
            "classifiedTweetsTimelineStats": {
                "5": hour,
                "6": None,
                "7": {"stats": None},
            },
            "unknown": [1],
        },
        {
            "classifiedTweets": {
                "a": None,
                "A": {"score": 2, "content": 'x\n"y"'},
                "b/c": {"sentiment": "Odd"},
            }
        },
        {
            "classifiedTweets": None,
            "classifiedTweetsStats": {},
            "classifiedTweetsTimelineStats": {},
        },
        {"classifiedTweets": {"a": {"content": 5}}},
        {"classifiedTweets": {"a": {"score": "0.5"}}},
        {"classifiedTweets": {"a": "text"}},
        {"classifiedTweets": []},
        {"classifiedTweetsStats": {"numberOfNeutralTweets": 1.5}},
        {"classifiedTweetsStats": 5},
        {"classifiedTweetsTimelineStats": {"05": hour}},
        {"classifiedTweetsTimelineStats": {"noon": hour}},
        {"classifiedTweetsTimelineStats": {"5": {"hour": "5"}}},
        [],
    ]
    payloads = [
        *(json.dumps(document, indent=1) for document in documents),
        "",
        "{} {}",
        '{"classifiedTweets": {',
    ]
    # Each of these stores also has an older, valid backup to fall back on.
    rows = [(-1 - k, -1 - k, at(1), payload) for k, payload in enumerate(payloads)]
    return rows + [
        (-101 - k, -1 - k, at(k % 2), payloads[0]) for k in range(len(payloads))
    ]


def _backup_chunks() -> list[tuple]:
    files = [
        (store_id, payload)
        for export_id, store_id, _, payload in _store_exports()
        if export_id == store_id
    ]
    rows = [
        (store, 50 * pos - 700, text[pos : pos + 5])
        for store, text in files
        for pos in range(0, len(text) + 1, 5)
    ]
    return [(-1 - k, *row) for k, row in enumerate(rows)]


def _stored_posts() -> list[tuple]:
    scores = [None, math.nan, math.inf, -math.inf, 0.3, -0.2, 0.300_001, 1e-300]
    labels = [None, "Positive", "Negative"]
    return [
        (f"{'zZ'[k % 2]}{k}", at(k), text, labels[k % 3], scores[k % 8])
        for k, text in enumerate(TEXTS)
    ]


def _count_updates() -> list[tuple]:
    return [(-1, at(9 * DAY), 0, 1, 1, 1), (-2, at(9 * DAY), -4, 0, 0, 0)] + [
        (-3, at(HOUR), 2, 9, 9, 9)
    ] * 3


def _edge_case_rows() -> dict[str, list[tuple]]:
    return {
        "posts": _posts(),
        "feed_lines": _feed_lines(),
        "corpus": _corpus(),
        "corpus_lines": _corpus_lines(),
        "documents": [(-1 - k, text) for k, text in enumerate(TEXTS)],
        "stored_hours": [(-1, 5, 1, 1, 1)],
        "count_updates": _count_updates(),
        "stored_posts": _stored_posts(),
        "store_exports": _store_exports(),
        "backup_chunks": _backup_chunks(),
    }


def write_edge_case_tables(source: str, target: Path) -> str:
    extra_rows = _edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        records = [
            dict(zip(table.column_names, row)) for row in extra_rows.get(name, [])
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)])
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def write_empty_tables(source: str, target: Path) -> str:
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table if name in ("saved_models", "model_weights") else table[:0],
            target / f"{name}.parquet",
        )
    return str(target)
