"""Parse the raw JSON Lines feed, where each line is a post, a notice, a keep-alive or a malformed record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    try_to_timestamp,
    unix_seconds,
    when,
)

from moodwire.functions.strict_json import (
    as_integer,
    as_string,
    is_absent,
    member,
    parse_object,
)

POST = "post"
BLANK = "blank"
MALFORMED = "malformed"
OTHER = "other"

POST_FIELDS_SCHEMA = "post_id bigint, created_unix bigint, author_id bigint, lang string, is_retweet boolean, text string"

# Feed timestamps look like 'Mon Mar 10 06:00:02 +0000 2025'. Spark cannot parse the weekday, so it is stripped.
_FEED_TIME_PATTERN = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
_FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _parse_unix_seconds(raw_ts: Column) -> Column:
    return unix_seconds(
        try_to_timestamp(
            regexp_extract(raw_ts, _FEED_TIME_PATTERN, 1), lit(_FEED_TIME_FORMAT)
        )
    )


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Add ``kind`` and the typed post fields (null for non-posts) to a batch or streaming DataFrame of lines.

    Bad payloads never raise: missing or mistyped fields become null. IDs are never converted through a double.
    """
    message = col("_message")
    post_fields = {
        "post_id": as_integer(member(message, "id")),
        "created_unix": _parse_unix_seconds(as_string(member(message, "created_at"))),
        "author_id": as_integer(member(message, "user.id")),
        "lang": as_string(member(message, "lang")),
        "is_retweet": ~is_absent(member(message, "retweeted_status")),
        "text": as_string(member(message, "text")),
    }
    kind = (
        when(~col("payload").rlike(r"[^\x00-\x20]"), BLANK)
        .when(message.isNull(), MALFORMED)
        .when(col("post_id").isNotNull() & col("text").isNotNull(), POST)
        .otherwise(OTHER)
    )
    return (
        lines_df.withColumn("_message", parse_object(col("payload")))
        .withColumns(post_fields)
        .withColumn("kind", kind)
        .withColumns(
            {name: when(col("kind") == POST, col(name)) for name in post_fields}
        )
        .drop("_message")
    )
