"""DuckDB reference queries for the ``intake`` plans."""

from moodwire.plans.inputs_sql import CSV_LINES, FEED, FILTERED_POSTS, period

CORPUS_CSV_INGEST = f"""WITH {CSV_LINES}
SELECT line_id, subset, status, if(status = 'accepted', (code = '4')::INTEGER, NULL) AS label,
       if(status = 'accepted', content, NULL) AS content
FROM csv_lines"""

FEED_STREAM_INGEST = f"""WITH {FEED}
SELECT line_id, kind, post_id, created_unix, author_id, lang, is_retweet, text FROM feed WHERE kind = 'post'
UNION ALL BY NAME
SELECT line_id, kind FROM feed WHERE kind <> 'post'"""

POST_STREAM_SOURCE = f"SELECT post_id, {period('received_at', 15)} AS batch_no, lang, is_retweet, text FROM posts"

ORIGINAL_POSTS_WITHOUT_NUMBERS = (
    f"WITH {FILTERED_POSTS} SELECT post_id, batch_no, epoch_hour, content FROM kept"
)

FILTER_FUNNEL = f"""
SELECT {period("received_at", 3600)} AS epoch_hour, count(*) AS n_received,
       count(*) FILTER (NOT english) AS n_other_language,
       count(*) FILTER (english AND flagged) AS n_flagged,
       count(*) FILTER (english AND NOT flagged AND prefixed) AS n_prefixed,
       count(*) FILTER (english AND NOT flagged AND NOT prefixed) AS n_kept
FROM (SELECT received_at, (lang = 'en') IS TRUE AS english, is_retweet IS TRUE AS flagged,
             starts_with(text, 'RT') IS TRUE AS prefixed FROM posts)
GROUP BY ALL"""

FEED_OUTAGES = f"""
WITH batches AS (SELECT {period("received_at", 15)} AS batch_no, count(*) AS n_rows FROM posts GROUP BY ALL)
SELECT previous + 1 AS first_batch_no, batch_no - 1 AS last_batch_no,
       15 * (batch_no - previous - 1) AS silent_seconds, n_rows AS n_rows_after
FROM (SELECT *, lag(batch_no) OVER (ORDER BY batch_no) AS previous FROM batches)
WHERE batch_no - previous > 4"""

FILTER_LANGUAGE = "SELECT post_id, lang FROM posts WHERE lang = 'en'"

FILTER_RETWEET_FLAG = (
    "SELECT post_id, is_retweet FROM posts WHERE is_retweet IS NOT TRUE"
)

FILTER_RETWEET_PREFIX = (
    "SELECT post_id, text FROM posts WHERE starts_with(text, 'RT') IS NOT TRUE"
)

PROJECT_TEXT = "SELECT post_id, coalesce(text, '') AS content FROM posts"

EPOCH_HOUR = f"SELECT post_id, {period('received_at', 3600)} AS epoch_hour FROM posts"

ASSIGN_ROW_ID = "SELECT count(*) AS n_rows, count(*) AS n_row_numbers, count(DISTINCT post_id) AS n_post_ids FROM posts"

FILTER_POLAR_LABELS = (
    "SELECT row_id, subset, sentiment FROM corpus WHERE sentiment IN (0, 4)"
)

ENCODE_LABEL = "SELECT row_id, (sentiment = 4)::INTEGER AS label, content FROM corpus WHERE sentiment IN (0, 4)"
