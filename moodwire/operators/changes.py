"""Per-batch change feed for the result tables, with the rows a subscribed dashboard needs to refresh."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, when

from moodwire.functions import clock
from moodwire.functions.sentiment import COUNT_COLUMNS, COUNTS_SCHEMA, sum_counts
from moodwire.operators.ordering import with_running_sums, top_k_per_group

CHANGES_SCHEMA = (
    f"batch_no bigint, table_name string, place int, change_kind string, epoch_hour bigint, {COUNTS_SCHEMA}, "
    "content string, sentiment string, score double"
)
MAX_DISPLAYED_POSTS = 5


def _change_kind(is_new: Column) -> Column:
    return when(is_new, "added").otherwise("changed").alias("change_kind")


def compute_timeline_changes(new_counts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the cumulative counts of each ``epoch_hour`` after each ``batch_no``, including the stored timeline.

    A batch affects hours other than its own only through late-arriving posts. ``place`` ranks its hours, newest first.
    """
    batch_counts = new_counts.groupBy("epoch_hour", "batch_no").agg(*sum_counts())
    joined = batch_counts.join(
        timeline.select("epoch_hour", struct(*COUNT_COLUMNS).alias("stored")),
        "epoch_hour",
        "left",
    )
    running_window = Window.partitionBy("epoch_hour").orderBy("batch_no")
    stored = col("stored")
    cumulative_counts = [
        (coalesce(stored[name], lit(0)) + F.sum(name).over(running_window)).alias(name)
        for name in COUNT_COLUMNS
    ]
    hour_rank = (
        row_number()
        .over(Window.partitionBy("batch_no").orderBy(desc("epoch_hour")))
        .alias("place")
    )
    is_new = stored.isNull() & (row_number().over(running_window) == 1)
    return joined.select(
        "batch_no", "epoch_hour", hour_rank, _change_kind(is_new), *cumulative_counts
    )


def compute_totals_changes(new_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the all-time counts after each ``batch_no``, including the stored totals."""
    stored = totals.first()
    batch_counts = new_counts.groupBy("batch_no").agg(
        *sum_counts(), lit(1).alias("one")
    )
    running_sums = with_running_sums(
        batch_counts,
        "batch_no",
        clock.day_of_batch(),
        {f"sum_{name}": name for name in (*COUNT_COLUMNS, "one")},
    )
    cumulative_counts = [
        (col(f"sum_{name}") + (stored[name] if stored else 0)).alias(name)
        for name in COUNT_COLUMNS
    ]
    is_new = (col("sum_one") == 1) & lit(stored is None)
    return running_sums.select(
        "batch_no", lit(1).alias("place"), _change_kind(is_new), *cumulative_counts
    )


def compute_posts_changes(polar_posts: DataFrame) -> DataFrame:
    """Return the latest ``MAX_DISPLAYED_POSTS`` non-neutral posts of each batch, ranked oldest first."""
    latest_posts = top_k_per_group(
        polar_posts,
        ["batch_no"],
        [desc("received_at"), desc("post_id")],
        MAX_DISPLAYED_POSTS,
    )
    reversed_rank = (
        F.max("place").over(Window.partitionBy("batch_no")) + 1 - col("place")
    )
    return latest_posts.select(
        "batch_no",
        reversed_rank.alias("place"),
        _change_kind(lit(True)),
        "content",
        "sentiment",
        "score",
    )


def compute_dashboard_changes(
    new_counts: DataFrame,
    polar_posts: DataFrame,
    totals: DataFrame,
    timeline: DataFrame,
) -> DataFrame:
    """Union the changes to all three tables, with the columns of ``CHANGES_SCHEMA``. Inapplicable columns are null."""
    changes_by_table = {
        "totals": compute_totals_changes(new_counts, totals),
        "timeline": compute_timeline_changes(new_counts, timeline),
        "posts": compute_posts_changes(polar_posts),
    }
    tagged_changes = (
        df.withColumn("table_name", lit(name)) for name, df in changes_by_table.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_changes
    )
