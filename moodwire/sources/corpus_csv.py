"""Ingest labelled posts from CSV files with headers.

Files differ in column order, and every rejected line must be reported with its location and reason. Spark's CSV reader
applies one header to all files and repairs bad quoting silently, so files are read as text lines and parsed here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from moodwire import runtime
from moodwire.operators.selection import NEGATIVE_CODE, POSITIVE_CODE

LABEL_COLUMN = "sentiment"
TEXT_COLUMN = "content"
ACCEPTED = "accepted"

# Matches a comma and the next field, which is either fully quoted with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^",]*+)'


def read_lines(
    spark: SparkSession, paths_by_subset: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read plain or compressed files as numbered lines, using the ``corpus_lines`` table schema.

    Large plain files are read in parallel blocks. A line's number is its position within its block plus the line
    count of all preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    subset_dfs = [
        spark.read.text(paths).select(
            lit(subset).alias("subset"),
            concat(lit(f"{subset}:"), "_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("raw_line"),
        )
        for subset, paths in paths_by_subset.items()
    ]
    df = runtime.materialize(
        reduce(DataFrame.union, subset_dfs).withColumn(
            "line_id", monotonically_increasing_id()
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(*block_keys, (cumulative_lines - col("last_id")).alias("offset"))
    )
    # Compressed files are not splittable, so reading only a few would leave most cores idle.
    if df.rdd.getNumPartitions() < runtime.get_core_count(spark):
        df = df.repartition(runtime.get_core_count(spark))
    line_no = (col("line_id") + col("offset")).alias("line_no")
    joined_df = df.join(runtime.broadcast_if_small(offsets_df), block_keys)
    return joined_df.select("line_id", "file_name", "subset", line_no, "raw_line")


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields`` with quotes intact, or null if the line is malformed (rejoining fields does not reproduce it)."""
    matches = regexp_extract_all(concat(lit(","), "raw_line"), lit(_FIELD_PATTERN), 1)
    is_well_formed = array_join("fields", ",") == col("raw_line")
    return lines_df.withColumn("fields", matches).withColumn(
        "fields", when(is_well_formed, col("fields"))
    )


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each header's field count (null if the header is invalid) and its label and text column indexes."""
    headers_df = _with_fields(lines_df.filter(col("line_no") == 1)).withColumn(
        "names", transform("fields", _unquote)
    )

    def appears_once(name: str) -> Column:
        return size("names") - size(array_remove("names", name)) == 1

    return headers_df.select(
        "file_name",
        when(
            appears_once(LABEL_COLUMN) & appears_once(TEXT_COLUMN), size("names")
        ).alias("n_fields"),
        (array_position("names", LABEL_COLUMN) - 1).cast("int").alias("label_index"),
        (array_position("names", TEXT_COLUMN) - 1).cast("int").alias("text_index"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Return all non-header lines with a ``status`` and, where parseable, ``sentiment`` and ``content``.

    The status is the first match among 'no_header', 'malformed', 'other_label' and 'accepted'.
    """
    rows_df = _with_fields(runtime.spread(lines_df.filter(col("line_no") != 1)))
    rows_df = rows_df.join(
        runtime.broadcast_if_small(_parse_headers(lines_df)), "file_name", "left"
    )
    matches_header = col("fields").isNotNull() & (size("fields") == col("n_fields"))
    parsed_cols = {
        "sentiment": when(matches_header, _unquote(get("fields", "label_index"))),
        "content": when(matches_header, _unquote(get("fields", "text_index"))),
    }
    status = (
        when(col("n_fields").isNull(), "no_header")
        .when(~matches_header, "malformed")
        .when(
            ~col("sentiment").isin(str(NEGATIVE_CODE), str(POSITIVE_CODE)),
            "other_label",
        )
        .otherwise(ACCEPTED)
    )
    return rows_df.withColumns(parsed_cols).select(
        *lines_df.columns, *parsed_cols, status.alias("status")
    )


def ingest_lines(lines_df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines to a new table partitioned by ``status``, and return its examples and rejected lines."""
    is_accepted = col("status") == ACCEPTED
    text_cols = {
        "content": when(is_accepted, col("content")),
        "raw_line": when(~is_accepted, col("raw_line")),
    }
    label = when(is_accepted, col("sentiment") == str(POSITIVE_CODE)).cast("int")
    parsed_df = (
        parse_lines(lines_df)
        .withColumns({**text_cols, "label": label})
        .drop("sentiment")
    )
    parsed_df.write.partitionBy("status").parquet(output_dir)
    stored_df = lines_df.sparkSession.read.schema(parsed_df.schema).parquet(output_dir)
    examples_df = stored_df.filter(is_accepted).select(
        "line_id", "subset", "label", "content"
    )
    rejects_df = stored_df.filter(~is_accepted).select(
        "line_id", "subset", "file_name", "line_no", "status", "raw_line"
    )
    return examples_df, rejects_df
