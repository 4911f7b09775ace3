"""File stream sources: a landing directory written by a receiver, and replay of a stored table through one."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from moodwire import runtime
from moodwire.functions import clock

# Sentinel timestamp, in Unix microseconds, that marks the end of a feed.
END_OF_FEED = (1 << 63) - 1
REPLAY_STRETCH_BYTES = 16 << 30

# Metadata column that identifies a row's source file. Only added where needed.
FILE_COLUMN = "_file"


class Bookmark(NamedTuple):
    """An inbox's read offset: the latest modification time read, and path hashes of the files read with that time."""

    modified: int
    files: list[int]


@dataclass(frozen=True)
class Inbox:
    """A file source over a landing directory. With a byte limit, a backlog is split across several micro-batches."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    file_format: str = "parquet"
    max_bytes_per_trigger: int | None = None

    @property
    def is_limited(self) -> bool:
        return self.max_bytes_per_trigger is not None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).format(self.file_format)
        if not self.is_limited:
            return reader.load(self.folder)
        return _with_file_metadata(
            reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger).load(
                self.folder
            )
        )

    def unread(self, bookmark: Bookmark | None, landed_by: int) -> DataFrame:
        """Return rows present at ``landed_by`` but deferred by the byte limit. Spark reads the oldest files first."""
        rows = _with_file_metadata(
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .load(self.folder)
        )
        modified = col("_metadata.file_modification_time")
        file = col(FILE_COLUMN)
        rows = rows.filter(unix_micros(modified) <= landed_by)
        if bookmark is None:
            return rows
        return rows.filter(unix_micros(modified) >= bookmark.modified).filter(
            ~file["hash"].isin(bookmark.files)
        )


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    modified = unix_micros("_metadata.file_modification_time")
    path_hash = xxhash64("_metadata.file_path")
    return rows.withColumn(
        FILE_COLUMN, struct(modified.alias("modified"), path_hash.alias("hash"))
    )


def advance_bookmark(bookmark: Bookmark | None, rows: DataFrame) -> Bookmark | None:
    """Return the updated bookmark after a micro-batch from a rate-limited inbox."""
    files = rows.select(f"{FILE_COLUMN}.*").dropna().distinct().collect()
    files += (
        [(bookmark.modified, path_hash) for path_hash in bookmark.files]
        if bookmark
        else []
    )
    latest = max((modified for modified, _ in files), default=None)
    return (
        Bookmark(
            latest, [path_hash for modified, path_hash in files if modified == latest]
        )
        if files
        else None
    )


@dataclass(frozen=True)
class Delivery:
    """An inbox that now contains all rows before the timestamp ``until``, in Unix microseconds."""

    inbox: Inbox
    until: int

    @property
    def is_last(self) -> bool:
        return self.until == END_OF_FEED


def compute_quantile_boundaries(
    rows: DataFrame, time_column: str, n_deliveries: int
) -> list[int]:
    """Return timestamps, in Unix microseconds, that split the rows about evenly. They are not aligned to batches."""
    quantiles = [k / n_deliveries for k in range(1, n_deliveries)]
    boundaries = rows.agg(
        percentile_approx(unix_micros(time_column), quantiles, 10 * n_deliveries)
    ).first()[0]
    return sorted(set(boundaries or ()))


def compute_day_boundaries(rows: DataFrame, time_column: str) -> list[int]:
    """Return the end timestamp, in Unix microseconds, of each UTC day that has at least one row."""
    days = (
        rows.select(clock.period_number(time_column, clock.DAY_SECONDS))
        .dropna()
        .distinct()
        .collect()
    )
    return sorted((day + 1) * clock.DAY_SECONDS * 1_000_000 for (day,) in days)


def replay(
    rows: DataFrame, time_column: str, cuts: Sequence[int] | None = None
) -> Iterator[Delivery]:
    """Replay a table as a stream in time order, one chunk per iteration, split at ``cuts`` (Unix microseconds).

    Each chunk is written only when the caller requests it, so ordering never depends on file modification times. By
    default there are two or more chunks of bounded size. Rows with a null timestamp cannot be ordered and are dropped.
    """
    spark = rows.sparkSession
    event_time = col(time_column)
    inbox = Inbox(spark, runtime.create_scratch_dir(spark, "inbox"), rows.schema)
    if cuts is None:
        cuts = compute_quantile_boundaries(
            rows,
            time_column,
            max(2, math.ceil(runtime.estimate_size_bytes(rows) / REPLAY_STRETCH_BYTES)),
        )
    is_pending = event_time.isNotNull()
    for cutoff in sorted(cuts):
        rows.filter(
            is_pending & (event_time < timestamp_micros(lit(cutoff)))
        ).write.mode("append").parquet(inbox.folder)
        yield Delivery(inbox, cutoff)
        is_pending = event_time >= timestamp_micros(lit(cutoff))
    rows.filter(is_pending).write.mode("append").parquet(inbox.folder)
    yield Delivery(inbox, END_OF_FEED)
