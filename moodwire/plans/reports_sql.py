"""DuckDB SQL equivalents of the ``reports`` plans."""

from moodwire.plans.inputs_sql import (
    CLASSIFIED,
    COUNT_SENTIMENTS,
    MERGED_TIMELINE,
    SUM_COUNTS,
    hour_label,
    period,
)

_SLICES = """slices AS (
    SELECT *, n_posts / nullif(sum(n_posts) OVER (PARTITION BY chart), 0) AS share
    FROM (SELECT unnest(['polar', 'polar', 'all', 'all', 'all']) AS chart,
                 unnest(['Positive', 'Negative', 'Positive', 'Negative', 'Neutral']) AS sentiment,
                 unnest([n_positive, n_negative, n_positive, n_negative, n_neutral]) AS n_posts
          FROM totals))"""

_ARCHIVE_SLICES = f"""WITH {CLASSIFIED}, totals AS (SELECT {COUNT_SENTIMENTS} FROM classified), {_SLICES}
SELECT sentiment, n_posts, share FROM slices"""

HOURLY_TIMELINE = f"WITH {CLASSIFIED} SELECT epoch_hour, {COUNT_SENTIMENTS} FROM classified GROUP BY ALL"

BATCH_SENTIMENT_COUNTS = f"WITH {CLASSIFIED} SELECT batch_no, {COUNT_SENTIMENTS} FROM classified GROUP BY ALL"

COMBINE_STATS = f"WITH {CLASSIFIED} SELECT {COUNT_SENTIMENTS} FROM classified"

STATS_LOOKUP = f"""WITH {MERGED_TIMELINE}
SELECT epoch_hour, count(n_total) > 0 AS is_stored, {SUM_COUNTS}
FROM (SELECT DISTINCT {period("created_at", 3600)} AS epoch_hour FROM posts WHERE created_at IS NOT NULL)
LEFT JOIN merged USING (epoch_hour) GROUP BY epoch_hour"""

COUNTS_ROLLUP = f"""WITH {MERGED_TIMELINE},
dated AS (SELECT *, DATE '1970-01-01' + floor(epoch_hour / 24)::INTEGER AS day FROM merged)
SELECT 'day' AS grain, day::VARCHAR AS period, count(*) AS n_hours, {SUM_COUNTS} FROM dated GROUP BY ALL
UNION ALL SELECT 'week', date_trunc('week', day)::DATE::VARCHAR, count(*), {SUM_COUNTS} FROM dated GROUP BY ALL
UNION ALL SELECT 'all', 'all', count(*), {SUM_COUNTS} FROM dated"""

SENTIMENT_SHARES = f"WITH {MERGED_TIMELINE}, totals AS (SELECT {SUM_COUNTS} FROM merged), {_SLICES} SELECT * FROM slices"

ARCHIVE_POLAR_SHARE = f"{_ARCHIVE_SLICES} WHERE chart = 'polar'"

ARCHIVE_SENTIMENT_SHARE = f"{_ARCHIVE_SLICES} WHERE chart = 'all'"

HOUR_RANGE_LABEL = f"WITH {MERGED_TIMELINE} SELECT epoch_hour, {hour_label('epoch_hour')} AS hour_label FROM merged"

LATEST_HOURS = f"""WITH {MERGED_TIMELINE}
SELECT epoch_hour, row_number() OVER (ORDER BY epoch_hour)::INTEGER AS place, {hour_label("epoch_hour")} AS hour_label,
       n_positive, n_negative
FROM (FROM merged ORDER BY epoch_hour DESC LIMIT 12)"""

LATEST_POSTS = """
SELECT post_key, row_number() OVER (ORDER BY post_key)::INTEGER AS place, coalesce(content, '') AS content,
       coalesce(sentiment, 'Neutral') AS sentiment, coalesce(score, 0) AS score
FROM (FROM stored_posts ORDER BY post_key DESC LIMIT 5)"""

SENTIMENT_SPIKES = f"""WITH hours AS ({HOURLY_TIMELINE}),
shares AS (
    SELECT epoch_hour, n_total, n_negative / n_total AS negative_share,
           sum(n_negative) OVER day_before / sum(n_total) OVER day_before AS baseline_share
    FROM hours WINDOW day_before AS (ORDER BY epoch_hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT *, (negative_share - baseline_share)
           / nullif(sqrt(baseline_share * (1 - baseline_share) / n_total), 0) AS z_score,
       (abs(round(z_score, 9)) >= 3) IS TRUE AS is_spike
FROM shares"""

TAG_SENTIMENT = rf"""WITH {CLASSIFIED},
tags AS (
    SELECT DISTINCT id,
           lower(unnest(regexp_extract_all(content, '(?:^|[\x00-\x20])([#@][\p{{L}}\p{{Nd}}_]+)', 1))) AS tag
    FROM kept)
SELECT tag, {COUNT_SENTIMENTS}, avg(score) AS mean_score FROM classified JOIN tags USING (id) GROUP BY tag"""

AUTHOR_SENTIMENT = f"""WITH {CLASSIFIED}
SELECT author_id, {COUNT_SENTIMENTS}, avg(score) AS mean_score, count(DISTINCT epoch_hour) AS n_hours,
       count(*) / (SELECT count(*) FROM kept) AS share_of_feed
FROM classified WHERE author_id IS NOT NULL GROUP BY author_id"""

STRONGEST_POSTS = f"""WITH {CLASSIFIED}
SELECT epoch_hour, sentiment,
       row_number() OVER (
           PARTITION BY epoch_hour, sentiment ORDER BY round(abs(score), 9) DESC, post_id, received_at
       )::INTEGER AS place,
       post_id, score, content
FROM classified WHERE sentiment <> 'Neutral' QUALIFY place <= 5"""

RETWEET_REACH = f"""WITH {CLASSIFIED},
originals AS (
    SELECT post_id AS original, arg_min(sentiment, received_at) AS sentiment FROM classified GROUP BY post_id),
reach AS (
    SELECT original, sentiment, count(DISTINCT post_id) AS n
    FROM originals LEFT JOIN (FROM posts WHERE is_retweet) ON retweet_of = original GROUP BY ALL)
SELECT sentiment, count(*) AS n_originals, count(*) FILTER (n > 0) AS n_retweeted, sum(n)::BIGINT AS n_retweets,
       max(n) AS max_retweets
FROM reach GROUP BY sentiment"""

TRENDING_TERMS = f"""WITH {CLASSIFIED},
counted AS (
    SELECT epoch_hour, sentiment, term, count(DISTINCT id) AS n_posts
    FROM classified JOIN kept_terms USING (id) WHERE sentiment <> 'Neutral' GROUP BY ALL),
shifted AS (SELECT epoch_hour + 1 AS epoch_hour, sentiment, term, n_posts AS earlier FROM counted)
SELECT epoch_hour, sentiment,
       row_number() OVER (
           PARTITION BY epoch_hour, sentiment ORDER BY n_posts - coalesce(earlier, 0) DESC, term)::INTEGER AS place,
       term, n_posts, coalesce(earlier, 0) AS n_before
FROM counted LEFT JOIN shifted USING (epoch_hour, sentiment, term)
WHERE n_posts > coalesce(earlier, 0) QUALIFY place <= 10"""

EXACT_TERM_COUNTS = f"""WITH {CLASSIFIED}
SELECT sentiment, term, sum(count(*)) OVER (PARTITION BY sentiment)::BIGINT AS n_all_terms, count(*) AS n_occurrences
FROM classified JOIN kept_terms USING (id) GROUP BY sentiment, term"""
