"""Feature extraction: tokenize text into terms and hash them into the buckets that models use as features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    get,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from moodwire.functions import text

NUM_BUCKETS = 1 << 18

# Column names used internally by feature extraction and scoring.
RESERVED_COLUMNS = frozenset(
    {"tokens", "buckets", "bucket", "position", "row_no", "tf", "df", "idf", "score"}
)


def hash_term(term: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Hash a term to its feature index.

    Saved models depend on the MurmurHash3 variant used by Spark's ``hash``. ``ml.feature.HashingTF`` handles a term's
    trailing bytes differently and would produce different buckets.
    """
    return pmod(F.hash(term), lit(num_buckets))


@dataclass(frozen=True)
class Featurizer:
    """Extracts features from a ``content`` column. A model only works with the featurizer it was trained with."""

    stop_words: tuple[str, ...]
    num_buckets: int = NUM_BUCKETS
    add_pairs: bool = False

    def __post_init__(self):
        if not 0 < self.num_buckets <= NUM_BUCKETS:
            raise ValueError(f"num_buckets must be between 1 and {NUM_BUCKETS}")

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``tokens`` and ``terms``: the tokens without stop words, preserving order and duplicates.

        Stop words are matched against normalized tokens but are not normalized themselves, so ``all`` is kept as ``al``.
        """
        df = df.withColumn("tokens", text.tokenize("content")).withColumn(
            "terms", self._without_stop_words()
        )
        if self.add_pairs:
            df = df.withColumn("terms", concat("terms", text.bigrams(col("terms"))))
        return df

    def _without_stop_words(self) -> Column:
        if not self.stop_words:
            return col("tokens")
        # Use one SQL expression because ``isin`` makes several JVM calls per word. Hex literals need no escaping.
        stop_word_literals = ", ".join(
            f"string(X'{word.encode().hex()}')" for word in self.stop_words
        )
        return expr(f"filter(tokens, token -> token NOT IN ({stop_word_literals}))")

    def hashed(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``buckets``, an ascending array with one bucket per term occurrence.

        If ``keep_cols`` includes ``terms``, the terms are reordered to match their buckets.
        """
        if conflicting_cols := RESERVED_COLUMNS.intersection(keep_cols):
            raise ValueError(
                f"rename these columns before keeping them: {', '.join(sorted(conflicting_cols))}"
            )
        df = self.with_terms(df)
        if "terms" not in keep_cols:
            buckets = transform("terms", lambda term: hash_term(term, self.num_buckets))
            return df.select(*keep_cols, sort_array(buckets).alias("buckets"))
        bucket_term_pairs = transform(
            "terms",
            lambda term: struct(
                hash_term(term, self.num_buckets).alias("bucket"), term.alias("term")
            ),
        )
        return (
            df.withColumn("_pairs", sort_array(bucket_term_pairs))
            .withColumn("terms", col("_pairs.term"))
            .select(*keep_cols, col("_pairs.bucket").alias("buckets"))
        )

    def term_frequencies(self, df: DataFrame, key_col: str) -> DataFrame:
        """Compute ``tf`` per row and bucket, summing over hash collisions. ``key_col`` must be unique."""
        bucket_counts = with_run_lengths(self.hashed(df, [key_col]))
        bucket_tf_pairs = arrays_zip(
            array_distinct("buckets").alias("bucket"), col("run_lengths").alias("tf")
        )
        return bucket_counts.select(key_col, inline_outer(bucket_tf_pairs)).filter(
            col("bucket").isNotNull()
        )


def with_run_lengths(hashed: DataFrame) -> DataFrame:
    """Add ``run_lengths``, the count of each distinct bucket in a row. Relies on sorted buckets to avoid a shuffle."""
    run_ends = transform(
        "buckets",
        lambda bucket, i: when(~bucket.eqNullSafe(get("buckets", i + 1)), i + 1),
    )
    run_lengths = transform(
        "_ends",
        lambda end, i: (end - coalesce(get("_ends", i - 1), lit(0))).cast("bigint"),
    )
    return (
        hashed.withColumn("_ends", array_compact(run_ends))
        .withColumn("run_lengths", run_lengths)
        .drop("_ends")
    )


def explode_terms(
    df: DataFrame, *keep_cols: Column | str, once_per_row: bool = False
) -> DataFrame:
    """Explode ``terms`` into one row per element, returning ``keep_cols`` and ``term``.

    A plain ``explode`` makes Catalyst push a non-empty filter below the tokenizer, which would then run twice.
    """
    terms = array_distinct("terms") if once_per_row else col("terms")
    return df.select(*keep_cols, explode_outer(terms).alias("term")).filter(
        col("term").isNotNull()
    )
