"""Texts in long format, one row per term occurrence, so terms can be weighted and summed with joins and aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from moodwire import runtime
from moodwire.operators.features import Featurizer, with_run_lengths
from moodwire.operators.selection import with_row_no

_WORKING_COLUMNS = ("row_no", "_shard", "_n_rows")
_FIXED_WIDTH = (NumericType, BooleanType, TimestampType, DateType)


def is_fixed_width(field: StructField) -> bool:
    """Return whether a column has a fixed-width type, which is cheap to repeat on every occurrence."""
    return isinstance(field.dataType, _FIXED_WIDTH)


@dataclass(frozen=True)
class Occurrences:
    """One row per term occurrence, with its ``position``, ``bucket`` and ``tf`` and, once attached, its ``idf``.

    A text without terms has one row with a null bucket. The ``key`` columns identify a text and are repeated on each
    of its rows. The ``carried`` pass-through columns can be large, so they are populated on its first row only.
    """

    rows: DataFrame
    key: tuple[str, ...]
    carried: tuple[str, ...]

    @classmethod
    def of(cls, hashed: DataFrame, scope: str | None = None) -> Occurrences:
        """Explode rows that have ``row_no`` and ``buckets``. If they have ``terms``, each row gets its ``term``."""
        fields = [field for field in hashed.schema.fields if field.name != "buckets"]
        repeated_cols = [
            field.name
            for field in fields
            if field.name == scope or is_fixed_width(field)
        ]
        # Spark's sorter compares the first key cheaply, so the column that uniquely identifies a text goes first.
        key = ("row_no", *(name for name in repeated_cols if name != "row_no"))
        carried = tuple(field.name for field in fields if field.name not in key)
        position = col("position")
        columns = [
            *key,
            *[
                when(coalesce(position, lit(0)) == 0, col(name)).alias(name)
                for name in carried
            ],
            position,
            "bucket",
            get("_counts", position).alias("tf"),
            (~get("buckets", position - 1).eqNullSafe(col("bucket"))).alias(
                "is_first_of_bucket"
            ),
        ]
        if "terms" in carried:
            columns.append(get("terms", position).alias("term"))
        term_counts = flatten(
            transform("run_lengths", lambda tf: array_repeat(tf, tf.cast("int")))
        )
        with_counts = with_run_lengths(hashed).withColumn("_counts", term_counts)
        exploded = with_counts.select(
            "*", posexplode_outer("buckets").alias("position", "bucket")
        )
        return cls(exploded.select(*columns), key, carried)

    def with_rows(self, rows: DataFrame) -> Occurrences:
        return replace(self, rows=rows)

    def look_up(self, bucket_lookup: DataFrame) -> Occurrences:
        """Left-join a lookup table with at most one row per bucket, which is therefore safe to broadcast."""
        return self.with_rows(
            self.rows.join(broadcast(bucket_lookup), "bucket", "left")
        )

    def per_text(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per text, with its original columns and the given aggregates."""
        carried = [first(name, ignorenulls=True).alias(name) for name in self.carried]
        return (
            self.rows.groupBy(*self.key)
            .agg(*carried, *aggregates)
            .drop(*_WORKING_COLUMNS)
        )

    def tfidf(self) -> DataFrame:
        """Return unnormalised sparse features in long format: the ``key`` columns, ``bucket``, ``tf`` and ``tfidf``."""
        first_occurrences = self.rows.filter(col("is_first_of_bucket"))
        return first_occurrences.select(*self.key, "bucket", "tf", _tfidf()).drop(
            *_WORKING_COLUMNS
        )

    def vectors(self) -> DataFrame:
        """Return each text with its sparse TF-IDF vector: ascending ``buckets`` and their ``values``."""
        entry = when(col("is_first_of_bucket"), struct("bucket", _tfidf()))
        texts = self.per_text(sort_array(collect_list(entry)).alias("_runs"))
        return texts.withColumns(
            {"buckets": col("_runs.bucket"), "values": col("_runs.tfidf")}
        ).drop("_runs")


def _tfidf() -> Column:
    return (col("tf") * col("idf")).alias("tfidf")


def materialize_hashed_rows(
    df: DataFrame, featurizer: Featurizer, keep: Sequence[str]
) -> DataFrame:
    """Tokenize, hash, number and materialize rows for a job that reads them more than once."""
    return runtime.materialize(with_row_no(featurizer.hashed(runtime.spread(df), keep)))
