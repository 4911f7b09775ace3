"""Ranking and running sums that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    For ``k`` up to 1000 Spark also applies the limit before the shuffle, so even a huge group shuffles only ``k`` rows
    from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def get_last_rows(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest ``key``, ranked in ascending order in ``place``."""
    row_struct = struct(key, *(name for name in df.columns if name != key))
    last_rows = (
        df.orderBy(desc(key))
        .limit(k)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )
    return last_rows.select(posexplode("rows")).select(
        "col.*", (col("pos") + 1).alias("place")
    )


def with_running_sums(
    df: DataFrame,
    order_by: str,
    block_id: Column,
    sums: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums, ascending by ``order_by``. ``sums`` maps each output column to its source column.

    ``block_id`` splits the rows into ranges of bounded size and must be non-decreasing in ``order_by``. Blocks are
    summed in parallel, and only the per-block totals are combined in a single task. ``df`` is read twice.
    """
    with_blocks = df.withColumn("_block", block_id)
    block_keys = [*group_cols, "_block"]
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(*[F.sum(source).alias(name) for name, source in sums.items()])
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_blocks), lit(0))
                for name in sums
            }
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: col(name) + F.sum(source).over(block_window)
        for name, source in sums.items()
    }
    return (
        with_blocks.join(offsets, block_keys).withColumns(running_sums).drop("_block")
    )
