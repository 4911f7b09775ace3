"""Export a result store to a single JSON backup file, and read it back in parallel.

One batch can hold more posts than fit in a row or a task. The document is therefore serialized across all
executors with one entry per line, which also makes it splittable on read::

    {"classifiedTweets": {
     "<post key>":{"content":"...","score":0.4,"sentiment":"Positive"}
    ,"<post key>":{...}
    },
     "classifiedTweetsStats":{"numberOfClassifiedTweets":7,...}
    ,"classifiedTweetsTimelineStats": {
     "483700":{"hour":483700,"stats":{...}}
    }}
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    inline,
    length,
    lit,
    posexplode,
    struct,
    substr,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

from moodwire import runtime
from moodwire.files import Folder
from moodwire.sources import backups
from moodwire.sources.backups import (
    COUNT_FIELDS,
    POSTS_SECTION,
    TIMELINE_SECTION,
    TOTALS_SECTION,
)

# Fixed lines written before, between and after the entries of the three sections.
_JSON_ENVELOPE = (f'{{"{POSTS_SECTION}": {{', "},", f',"{TIMELINE_SECTION}": {{', "}}")
_ENTRY_SCHEMA = StructType(
    [*backups.POST_TYPE, *backups.COUNTS_TYPE, *backups.HOUR_TYPE]
)


def _serialize_entries(
    df: DataFrame, section_index: int, key: Column, value: Column
) -> DataFrame:
    """Serialize each row as a ``"key":value`` line, prefixing all but the first in key order with a comma."""
    json_object = to_json(create_map(key, value), {"ignoreNullFields": "true"})
    entries_df = df.select(key.alias("key"), json_object.alias("json"))
    prefix = when(col("key") == df.agg(F.min(key)).scalar(), " ").otherwise(",")
    line = concat(prefix, substring("json", 2, length("json") - 2))
    return entries_df.select(
        lit(2 * section_index + 1).alias("place"), "key", line.alias("line")
    )


def write_export(
    posts_df: DataFrame, totals_df: DataFrame, timeline_df: DataFrame, path: str
) -> None:
    """Write the three result tables to a new JSON file, omitting nulls and non-finite scores (invalid in JSON)."""
    spark = posts_df.sparkSession
    score, hour = col("score"), col("epoch_hour")
    post = struct(
        "content", when(F.abs(score) < float("inf"), score).alias("score"), "sentiment"
    )
    counts = struct(
        *[col(name).alias(json_field) for name, json_field in COUNT_FIELDS.items()]
    )
    envelope_df = spark.range(1).select(
        posexplode(lit(list(_JSON_ENVELOPE))).alias("run", "line")
    )
    line_dfs = [
        envelope_df.select(
            (2 * col("run")).alias("place"), lit("").alias("key"), "line"
        ),
        _serialize_entries(posts_df, 0, col("post_key"), post),
        _serialize_entries(totals_df, 1, lit(TOTALS_SECTION), counts),
        _serialize_entries(
            timeline_df,
            2,
            hour.cast("string"),
            struct(hour.alias("hour"), counts.alias("stats")),
        ),
    ]
    document_df = (
        runtime.materialize(reduce(DataFrame.unionByName, line_dfs))
        .orderBy("place", "key")
        .select("line")
    )

    parent_dir, _, file_name = path.rpartition("/")
    folder = Folder(spark, parent_dir or ".")
    parts_dir = folder.new_name(f"{file_name}.parts")
    try:
        document_df.write.text(f"{folder.location}/{parts_dir}", compression="none")
        folder.join_parts(parts_dir, file_name)
    finally:
        folder.discard_if_made_here(parts_dir)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by ``write_export`` as ``section``, ``key`` (null for the totals) and ``entry``."""
    json_object = concat(lit("{"), substr(col("value"), lit(2)), lit("}"))
    parsed = from_json(
        json_object, MapType(StringType(), _ENTRY_SCHEMA), {"mode": "FAILFAST"}
    )
    entry = col("entry")
    is_totals = entry[COUNT_FIELDS["n_total"]].isNotNull()
    section = when(is_totals, TOTALS_SECTION).when(
        entry["hour"].isNotNull(), TIMELINE_SECTION
    )
    return (
        spark.read.text(path)
        .filter(~col("value").isin(*_JSON_ENVELOPE))
        .select(explode(parsed).alias("key", "entry"))
        .select(
            section.otherwise(POSTS_SECTION).alias("section"),
            when(~is_totals, col("key")).alias("key"),
            entry,
        )
    )


def flatten_export(entries_df: DataFrame) -> DataFrame:
    """Flatten an export to one row per leaf value with its slash-separated path, for comparing or searching backups."""

    def flatten(
        value: Column, data_type: DataType, path: tuple[str, ...]
    ) -> list[Column]:
        if isinstance(data_type, StructType):
            return [
                leaf
                for f in data_type
                for leaf in flatten(value[f.name], f.dataType, (*path, f.name))
            ]
        text, number = (
            (value, lit(None)) if data_type == StringType() else (lit(None), value)
        )
        value_cols = text.cast("string").alias("text_value"), number.cast(
            "double"
        ).alias("number_value")
        return [struct(lit("/".join(path)).alias("member"), *value_cols)]

    return (
        entries_df.select(
            "section", "key", inline(array(*flatten(col("entry"), _ENTRY_SCHEMA, ())))
        )
        .filter(col("text_value").isNotNull() | col("number_value").isNotNull())
        .select(
            concat_ws("/", "section", "key", "member").alias("leaf_path"),
            "text_value",
            "number_value",
        )
    )
