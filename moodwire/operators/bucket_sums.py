"""Row-local text scoring against a precomputed vector of per-bucket values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from moodwire.operators.features import NUM_BUCKETS


def collect_bucket_vector(
    bucket_values: DataFrame, value: Column | str, default: float = 0.0
) -> np.ndarray:
    """Collect a DataFrame with at most one row per ``bucket`` into a fixed-size dense vector."""
    table = (
        bucket_values.filter(col("bucket") >= 0)
        .select("bucket", coalesce(value, lit(default)))
        .toArrow()
    )
    vector = np.full(NUM_BUCKETS, default)
    vector[table[0].to_numpy()] = table[1].to_numpy()
    return vector


def sum_over_buckets(spark: SparkSession, vector: np.ndarray) -> Column:
    """Sum the vector's values at each row's ``buckets``. Broadcasting it avoids an explode, join or shuffle."""
    broadcast_vector = spark.sparkContext.broadcast(vector)

    @arrow_udf("double")
    def bucket_sums(buckets: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(buckets)), buckets.value_lengths().to_numpy()
        )
        return pa.array(
            np.bincount(
                row_indices,
                broadcast_vector.value[buckets.flatten().to_numpy()],
                len(buckets),
            ),
            pa.float64(),
        )

    return bucket_sums("buckets")
