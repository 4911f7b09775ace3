"""Match URLs against allow and block rules using an equi-join, regardless of the number of rules.

Each URL is expanded into the expressions that a matching rule could have: a host suffix followed by a path prefix.
Expressions are joined to rules on a prefix of their SHA-256 digest, and the full digest confirms a match. Only
built-in Spark functions are used, and only matches are aggregated per URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    flatten,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from moodwire import runtime

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "action string, host string, path string"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _hash_prefix(digest: str, n_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, n_bytes)), 16, 10).cast("bigint")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Evaluate each ``url``, returning ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict``.

    A rule (``RULES_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's. The longest rule
    takes precedence, with ties broken by longer host, then block over allow. If no rule matches, as for a null URL,
    the rule is null and the verdict is ``default``. Rules without a host or a known action are ignored, and a null
    path matches every path. Duplicate rows and rows with a null id are evaluated normally.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix must have 1 to 7 bytes")
    rules = runtime.materialize(_hash_rules(rules, prefix_bytes))
    path_shape = struct(
        F.length("rule_path").alias("length"),
        col("rule_path").endswith("/").alias("is_folder"),
    )
    weighted_count, label_counts, path_shapes = rules.agg(
        runtime.weighted_row_count(rules),
        collect_set(size(split("rule_host", r"\."))),
        collect_set(path_shape),
    ).first()

    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    digests = _expression_digests(sorted(label_counts), sorted(path_shapes))
    expressions = urls.select("*", posexplode_outer(digests).alias("place", "digest"))
    expressions = expressions.withColumn("prefix", _hash_prefix("digest", prefix_bytes))
    candidates = expressions.join(
        runtime.broadcast_if_small(rules, weighted_count), "prefix", "left"
    )

    rule = concat("rule_host", "rule_path")
    precedence = struct(
        F.length(rule), F.length("rule_host"), col("action"), rule.alias("rule")
    )
    is_match = col("digest") == col("rule_digest")
    is_first = coalesce("place", lit(0)) == 0
    evaluated = (
        candidates.filter(is_match | is_first)
        .groupBy(*urls.columns)
        .agg(
            F.max(when(is_match, precedence)).alias("winner"),
            count_if(is_first).alias("n_rows"),
        )
        .withColumn("row", explode(sequence(lit(1), "n_rows")))
    )
    return evaluated.select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.action", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("action").isin(ALLOW, BLOCK))
    group_keys = _ascii_lower("host").alias("rule_host"), coalesce(
        "path", lit("")
    ).alias("rule_path")
    action = when(bool_or(col("action") == BLOCK), BLOCK).otherwise(ALLOW)
    deduped_rules = valid_rules.groupBy(*group_keys).agg(action.alias("action"))
    hashed_rules = deduped_rules.withColumn(
        "rule_digest", _digest(col("rule_host"), col("rule_path"))
    )
    return hashed_rules.withColumn("prefix", _hash_prefix("rule_digest", prefix_bytes))


def _expression_digests(
    label_counts: list[int], path_shapes: list[tuple[int, bool]]
) -> Column:
    """Hash only the host suffixes and path prefixes whose shape occurs in a rule, to bound the join fan-out per URL."""

    def extract_path_prefix(length: int, is_folder: bool) -> Column:
        has_shape = (
            substring("path", length, 1) == "/"
            if is_folder
            else F.length("path") >= length
        )
        return when(has_shape, left("path", lit(length)))

    def deduplicate_non_null(parts: list[Column]) -> Column:
        return array_distinct(array_compact(array(*parts).cast("array<string>")))

    hosts = deduplicate_non_null(
        [substring_index("host", ".", -n_labels) for n_labels in label_counts]
    )
    paths = deduplicate_non_null([extract_path_prefix(*shape) for shape in path_shapes])
    return flatten(
        transform(
            hosts, lambda host: transform(paths, lambda path: _digest(host, path))
        )
    )
