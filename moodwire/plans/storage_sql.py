"""DuckDB SQL equivalents of the ``storage`` plans."""

from moodwire.plans import inputs_sql as sql

_COUNT_FIELDS = {
    "n_total": "numberOfClassifiedTweets",
    "n_positive": "numberOfPositiveTweets",
    "n_negative": "numberOfNegativeTweets",
    "n_neutral": "numberOfNeutralTweets",
}


def _extract_counts(document: str, path: str) -> str:
    return ", ".join(
        f"coalesce(TRY_CAST({document} ->> '{path}.{field}' AS BIGINT), 0) AS {column}"
        for column, field in _COUNT_FIELDS.items()
    )


def _has_type(document: str, path: str, *types: str) -> str:
    return f"coalesce(json_type({document}, '{path}'), 'NULL') IN {('NULL', *types)}"


def _has_valid_counts(document: str, path: str) -> str:
    field_checks = (
        _has_type(document, f"{path}.{field}", "BIGINT", "UBIGINT")
        for field in _COUNT_FIELDS.values()
    )
    return " AND ".join([_has_type(document, path, "OBJECT"), *field_checks])


def _select_entries(section: str) -> str:
    entries = f"""map_entries(json_transform(document -> '$.{section}', '"MAP(VARCHAR, JSON)"'))"""
    return (
        f"SELECT export_id, unnest({entries}, max_depth := 2) FROM documents_of_exports"
    )


def _build_backup_ctes(exports_table: str) -> str:
    return f"""documents_of_exports AS MATERIALIZED (SELECT *, {sql.JSON_OBJECT} AS document FROM {exports_table}),
post_entries AS MATERIALIZED ({_select_entries("classifiedTweets")}),
hour_entries AS MATERIALIZED ({_select_entries("classifiedTweetsTimelineStats")}),
mistyped AS (
    SELECT export_id FROM post_entries
    WHERE NOT ({_has_type("value", "$", "OBJECT")} AND {_has_type("value", "$.content", "VARCHAR")}
        AND {_has_type("value", "$.sentiment", "VARCHAR")}
        AND {_has_type("value", "$.score", "DOUBLE", "BIGINT", "UBIGINT")})
    UNION SELECT export_id FROM hour_entries
    WHERE NOT (regexp_full_match(key, '0|-?[1-9][0-9]*') AND {_has_type("value", "$", "OBJECT")}
        AND {_has_type("value", "$.hour", "BIGINT", "UBIGINT")} AND {_has_valid_counts("value", "$.stats")})),
readable AS MATERIALIZED (
    SELECT export_id, store_id, exported_at, {_extract_counts("document", "$.classifiedTweetsStats")}
    FROM documents_of_exports ANTI JOIN mistyped USING (export_id)
    WHERE document IS NOT NULL AND {_has_valid_counts("document", "$.classifiedTweetsStats")}
        AND {_has_type("document", "$.classifiedTweets", "OBJECT")}
        AND {_has_type("document", "$.classifiedTweetsTimelineStats", "OBJECT")}),
hours AS (
    SELECT export_id, TRY_CAST(key AS BIGINT) AS epoch_hour, {_extract_counts("value", "$.stats")}
    FROM hour_entries SEMI JOIN readable USING (export_id))"""


BACKUP_CTES = _build_backup_ctes("store_exports")

MERGE_HOURLY_STATS = f"WITH {sql.MERGED_TIMELINE} SELECT * FROM merged"

REBUILD_TIMELINE = f"""WITH {sql.CLASSIFIED}
SELECT epoch_hour, count(DISTINCT batch_no) AS n_batches, {sql.COUNT_SENTIMENTS} FROM classified GROUP BY ALL"""

RESCORE_BACKFILL = f"""WITH {sql.CLASSIFIED},
rescored AS (
    SELECT epoch_hour, {sql.COUNT_SENTIMENTS}, count(*) FILTER (sentiment <> old_sentiment) AS n_moved
    FROM ({sql.score_query("kept", sql.saved_weights("candidate"))})
    JOIN (SELECT id, sentiment AS old_sentiment FROM classified) USING (id) GROUP BY ALL)
SELECT epoch_hour, {sql.SUM_COUNTS}, coalesce(sum(n_moved), 0)::BIGINT AS n_relabelled
FROM (FROM stored_hours UNION ALL BY NAME FROM rescored) GROUP BY epoch_hour"""

RELABEL_STORED_POSTS = f"""
SELECT post_key, sentiment AS old_sentiment, {sql.sentiment("coalesce(score, 0)")} AS new_sentiment,
       new_sentiment = 'Neutral' AS is_removed
FROM stored_posts"""

RESET_RESULTS = """
SELECT 'posts' AS table_name, 'before' AS phase, count(*) AS n_rows, count(*) AS n_posts FROM stored_posts
UNION ALL SELECT 'timeline', 'before', count(*), coalesce(sum(n_total), 0)::BIGINT FROM stored_hours
UNION ALL SELECT 'totals', 'before', 1, coalesce(sum(n_total), 0)::BIGINT FROM stored_hours
UNION ALL SELECT unnest(['posts', 'timeline', 'totals']), 'reset', 0, 0"""

STORE_RESET = f"""WITH {sql.NEW_COUNTS} {RESET_RESULTS}
UNION ALL SELECT 'posts', 'refilled', 0, 0
UNION ALL SELECT 'timeline', 'refilled', count(DISTINCT epoch_hour), coalesce(sum(n_total), 0)::BIGINT FROM new_counts
UNION ALL SELECT 'totals', 'refilled', least(count(*), 1), coalesce(sum(n_total), 0)::BIGINT FROM new_counts"""

_COUNT_FIELD_NAMES = f"unnest({list(_COUNT_FIELDS.values())})"
_COUNT_FIELD_VALUES = f"unnest([{', '.join(_COUNT_FIELDS)}])"

STORE_EXPORT = f"""
WITH latest AS (
    SELECT 'classifiedTweets/' || post_key AS path, * FROM stored_posts
    QUALIFY rank() OVER (ORDER BY {sql.period("saved_at", 15)} DESC) = 1),
hours AS (SELECT 'classifiedTweetsTimelineStats/' || epoch_hour AS path, * FROM stored_hours)
SELECT path || '/content' AS leaf_path, content AS text_value, NULL::DOUBLE AS number_value
    FROM latest WHERE content IS NOT NULL
UNION ALL SELECT path || '/sentiment', sentiment, NULL FROM latest WHERE sentiment IS NOT NULL
UNION ALL SELECT path || '/score', NULL, score FROM latest WHERE isfinite(score) AND NOT {sql.is_nan("score")}
UNION ALL SELECT path || '/hour', NULL, epoch_hour FROM hours
UNION ALL SELECT path || '/stats/' || {_COUNT_FIELD_NAMES}, NULL, {_COUNT_FIELD_VALUES} FROM hours
UNION ALL SELECT 'classifiedTweetsStats/' || {_COUNT_FIELD_NAMES}, NULL, {_COUNT_FIELD_VALUES}
    FROM (SELECT {sql.SUM_COUNTS} FROM hours)"""

RESTORE_STORE = f"""WITH {BACKUP_CTES},
newest AS (
    SELECT store_id, export_id FROM readable
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY exported_at DESC, export_id DESC) = 1)
SELECT store_id, epoch_hour, export_id, n_total, n_positive, n_negative, n_neutral
FROM newest JOIN hours USING (export_id)"""

_POST_FIELDS = """coalesce(value ->> '$.content', '') AS content,
    coalesce(value ->> '$.sentiment', 'Neutral') AS sentiment,
    coalesce(TRY_CAST(value ->> '$.score' AS DOUBLE), 0) AS score"""

STORE_IMPORT = f"""
WITH files AS (
    SELECT store_id, store_id AS export_id, 0 AS exported_at, string_agg(chunk, '' ORDER BY chunk_no) AS payload
    FROM backup_chunks GROUP BY store_id),
{_build_backup_ctes("files")}
SELECT store_id, 'posts' AS table_name, key AS entry_key, {_POST_FIELDS}
    FROM readable JOIN post_entries USING (export_id)
UNION ALL BY NAME SELECT 'totals' AS table_name, '' AS entry_key, * EXCLUDE (export_id, exported_at) FROM readable
UNION ALL BY NAME SELECT export_id AS store_id, 'timeline' AS table_name, epoch_hour::VARCHAR AS entry_key,
    * EXCLUDE (export_id, epoch_hour) FROM hours
UNION ALL BY NAME SELECT store_id, 'unreadable' AS table_name, '' AS entry_key
    FROM files ANTI JOIN readable USING (export_id)"""

SCAN_EXPORT_POSTS = f"""WITH {BACKUP_CTES}
SELECT export_id, key AS post_key, store_id, {_POST_FIELDS} FROM readable JOIN post_entries USING (export_id)"""

SCAN_EXPORT_COUNTS = f"""WITH {BACKUP_CTES}
SELECT * FROM hours UNION ALL BY NAME SELECT * EXCLUDE (store_id, exported_at) FROM readable"""

_GAP_COLUMNS = ", ".join(
    f"(any_value(r.{name}) - coalesce(sum(h.{name}), 0))::BIGINT AS gap_{name.removeprefix('n_')}"
    for name in _COUNT_FIELDS
)

AUDIT_EXPORT_TOTALS = f"""WITH {BACKUP_CTES},
gaps AS (
    SELECT export_id, count(epoch_hour) AS n_hours, {_GAP_COLUMNS}
    FROM readable r LEFT JOIN hours h USING (export_id) GROUP BY export_id)
SELECT export_id, store_id,
       CASE WHEN n_hours IS NULL THEN 'unreadable'
            WHEN [gap_total, gap_positive, gap_negative, gap_neutral] = [0, 0, 0, 0] THEN 'consistent'
            ELSE 'drifted' END AS status,
       gaps.* EXCLUDE (export_id)
FROM store_exports LEFT JOIN gaps USING (export_id)"""
