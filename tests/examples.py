"""A tiny model and helpers for building test posts. All test texts are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from moodwire.sources.tables import SCHEMAS
from tests import brute_force

POSTS_SCHEMA = SCHEMAS["posts"]
STOP_WORDS = ("a", "is", "the")
WEIGHTS = {
    brute_force.bucket(term): weight
    for term, weight in {
        "lovely": 2.0,
        "nice": 1.0,
        "ferry": 0.01,
        "grim": -1.0,
        "awful": -2.0,
    }.items()
}
START = datetime(2025, 3, 10, 6, tzinfo=UTC)
FIRST_HOUR = int(START.timestamp()) // 3600
FIRST_BATCH = int(START.timestamp()) // 15


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def micros(seconds: float) -> int:
    return round(at(seconds).timestamp() * 1_000_000)


class Post(NamedTuple):
    post_id: int
    received_at: datetime
    created_at: datetime | None = None
    author_id: int | None = None
    lang: str | None = "en"
    is_retweet: bool | None = False
    retweet_of: int | None = None
    text: str | None = None


def post(post_id: int, seconds: float, text: str | None, **fields) -> Post:
    return Post(post_id, at(seconds), text=text, **fields)


class ClassifiedPost(NamedTuple):
    post_id: int
    batch_no: int
    score: float
    sentiment: str


def classified(posts: Iterable[Post]) -> list[ClassifiedPost]:
    """Return the tiny model's expected classifications for the posts."""
    batches = defaultdict(list)
    for row in posts:
        if (
            row.lang == "en"
            and not row.is_retweet
            and not (row.text or "").startswith("RT")
        ):
            batches[int(row.received_at.timestamp() // 15)].append(row)
    return [
        ClassifiedPost(row.post_id, batch_no, score, brute_force.sentiment(score))
        for batch_no, rows in batches.items()
        for row, score in zip(
            rows, brute_force.scores([row.text for row in rows], WEIGHTS, STOP_WORDS)
        )
    ]


def count_sentiments(rows: Sequence[ClassifiedPost]) -> tuple[int, int, int, int]:
    counts = Counter(row.sentiment for row in rows)
    return len(rows), counts["Positive"], counts["Negative"], counts["Neutral"]


def count_sentiments_by(
    key: Callable[[ClassifiedPost], int], rows: Sequence[ClassifiedPost]
) -> list[tuple]:
    return [
        (value, *count_sentiments([row for row in rows if key(row) == value]))
        for value in sorted(set(map(key, rows)))
    ]


def timeline(posts: Iterable[Post]) -> list[tuple]:
    return count_sentiments_by(lambda row: row.batch_no // 240, classified(posts))
