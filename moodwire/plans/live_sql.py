"""DuckDB reference queries that compute the final output of the ``live`` streaming jobs from the full input tables."""

from moodwire.plans import inputs_sql as sql
from moodwire.plans.storage_sql import BACKUP_CTES, AUDIT_EXPORT_TOTALS

_LIVE = sql.saved_weights("live")
_TIMELINE = f"SELECT epoch_hour, {sql.COUNT_SENTIMENTS} FROM classified GROUP BY ALL"
_BATCHES = f"""{sql.CLASSIFIED},
batches AS (SELECT batch_no, epoch_hour, {sql.COUNT_SENTIMENTS} FROM classified GROUP BY ALL)"""
_LATEST = f"""{sql.CLASSIFIED},
latest AS (FROM classified WHERE sentiment <> 'Neutral' AND batch_no = (SELECT max(batch_no) FROM kept))"""

STREAM_SENTIMENT_MONITOR = f"WITH {sql.CLASSIFIED} {_TIMELINE}"

STREAM_HOURLY_COUNTS = STREAM_SENTIMENT_MONITOR

DASHBOARD_REFRESH = f"""WITH {_LATEST},
bars AS (
    SELECT *, row_number() OVER (ORDER BY epoch_hour) AS place FROM ({_TIMELINE} ORDER BY epoch_hour DESC LIMIT 12))
SELECT unnest(['polar', 'polar', 'all', 'all', 'all']) AS panel, 1 AS place,
       unnest(['Positive', 'Negative', 'Positive', 'Negative', 'Neutral']) AS sentiment, '' AS caption,
       unnest([n_positive, n_negative, n_positive, n_negative, n_neutral])::DOUBLE AS amount
    FROM (SELECT {sql.COUNT_SENTIMENTS} FROM classified)
UNION ALL SELECT 'timeline', place::INTEGER, unnest(['Positive', 'Negative']), {sql.hour_label("epoch_hour")},
       unnest([n_positive, n_negative]) FROM bars
UNION ALL SELECT 'posts', row_number() OVER (ORDER BY received_at, post_id)::INTEGER, sentiment, content, score
    FROM (FROM latest ORDER BY received_at DESC, post_id DESC LIMIT 5)"""

_COUNTS = ("n_total", "n_positive", "n_negative", "n_neutral")
_RUNNING_COUNTS = f"""batch_no, 1 AS place, if(row_number() OVER so_far = 1, 'added', 'changed') AS change_kind,
    {", ".join(f"(sum({name}) OVER so_far)::BIGINT AS {name}" for name in _COUNTS)}"""

STREAM_DASHBOARD_FEED = f"""WITH {_BATCHES},
shown AS (
    FROM classified WHERE sentiment <> 'Neutral'
    QUALIFY row_number() OVER (PARTITION BY batch_no ORDER BY received_at DESC, post_id DESC) <= 5)
SELECT batch_no, table_name, place, change_kind, epoch_hour, {", ".join(_COUNTS)}, content, sentiment, score FROM (
    SELECT 'totals' AS table_name, {_RUNNING_COUNTS} FROM batches WINDOW so_far AS (ORDER BY batch_no)
    UNION ALL BY NAME (
        SELECT 'timeline' AS table_name, epoch_hour, {_RUNNING_COUNTS}
        FROM batches WINDOW so_far AS (PARTITION BY epoch_hour ORDER BY batch_no))
    UNION ALL BY NAME SELECT 'posts' AS table_name, batch_no, 'added' AS change_kind, content, sentiment, score,
        row_number() OVER (PARTITION BY batch_no ORDER BY received_at, post_id)::INTEGER AS place FROM shown)"""

_RELAYED = sql.classified_posts_cte(
    "relayed_posts", batch_time="greatest(received_at, landed_at)"
)

STREAM_LATE_ARRIVALS = f"""WITH {_RELAYED}
SELECT delivery_id, post_id,
       CASE WHEN {sql.period("received_at", 15)} < batch_no THEN 'late'
            WHEN {sql.period("landed_at", 15)} < batch_no THEN 'early' ELSE 'on_time' END AS timing,
       batch_no, epoch_hour, score, sentiment
FROM classified"""

STREAM_TIMELY_RESULTS = f"""WITH {_RELAYED},
days AS (SELECT DISTINCT {sql.period("landed_at", 86400)} AS epoch_day FROM relayed_posts),
closes AS (
    SELECT epoch_day, count(id) AS n_total, count(*) FILTER (sentiment = 'Positive') AS n_positive,
           count(*) FILTER (sentiment = 'Negative') AS n_negative, count(*) FILTER (sentiment = 'Neutral') AS n_neutral,
           count(DISTINCT epoch_hour) AS n_hours, max(batch_no) AS last_batch_no
    FROM days LEFT JOIN classified ON (batch_no + 1) * 15 <= (epoch_day + 1) * 86400 GROUP BY epoch_day)
SELECT {sql.format_epoch_day("epoch_day")} AS utc_day, * EXCLUDE (epoch_day),
       (SELECT count(*) FROM classified WHERE batch_no = last_batch_no AND sentiment <> 'Neutral') AS n_stored_posts,
       (SELECT count(*) FROM kept WHERE {sql.period("landed_at", 86400)} <= epoch_day) - n_total AS n_waiting
FROM closes"""

STORE_TAKEOVER = f"""WITH {sql.CLASSIFIED}, {BACKUP_CTES},
chosen AS (
    SELECT export_id FROM store_exports JOIN ({AUDIT_EXPORT_TOTALS}) USING (export_id)
    WHERE status = 'drifted' ORDER BY exported_at DESC, export_id DESC LIMIT 1),
restored AS (
    SELECT epoch_hour::VARCHAR AS period, * FROM hours SEMI JOIN chosen USING (export_id)
    UNION ALL BY NAME SELECT 'all' AS period, * FROM readable SEMI JOIN chosen USING (export_id)
    UNION ALL BY NAME SELECT 'all' AS period),
added AS (SELECT unnest([epoch_hour::VARCHAR, 'all']) AS period, * FROM ({_TIMELINE}))
SELECT phase, period, (FROM chosen) AS export_id, {sql.SUM_COUNTS}
FROM (SELECT unnest(['restored', 'resumed']) AS phase, * FROM restored
      UNION ALL BY NAME SELECT 'resumed' AS phase, * FROM added)
GROUP BY phase, period"""

STREAM_LATEST_BATCH = (
    f"WITH {_LATEST} SELECT post_id, batch_no, content, sentiment, score FROM latest"
)

LATEST_BATCH_SINK = f"""WITH {_LATEST}
SELECT count(DISTINCT batch_no) AS n_batches, max(batch_no) AS batch_no, count(*) AS n_posts FROM latest"""

STREAM_MONITOR_RESTART = f"""WITH {sql.CLASSIFIED}
SELECT epoch_hour, {sql.SUM_COUNTS} FROM (FROM stored_hours UNION ALL BY NAME {_TIMELINE}) GROUP BY epoch_hour"""

STREAM_RESUME = f"WITH {sql.CLASSIFIED} SELECT {sql.COUNT_SENTIMENTS} FROM classified HAVING count(*) > 0"

STREAM_MODEL_SWAP = f"""WITH {sql.CLASSIFIED}
SELECT epoch_hour, model_name, {sql.COUNT_SENTIMENTS}
FROM (SELECT 'live' AS model_name, * FROM classified
      UNION ALL SELECT 'candidate', * FROM ({sql.score_query("kept", sql.saved_weights("candidate"))}))
WHERE (model_name = 'live') = (epoch_us(received_at) < epoch_us(TIMESTAMP '2025-03-11 18:30:00')) GROUP BY ALL"""

STREAM_COUNT_ONCE = f"""
WITH first_deliveries AS (FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
{sql.classified_posts_cte("first_deliveries")} {_TIMELINE}"""

FEED_SENTIMENT_MONITOR = f"""WITH {sql.FEED}, {sql.classified_posts_cte("(FROM feed WHERE kind = 'post')")}
SELECT line_id, post_id, batch_no, content, score, sentiment FROM classified WHERE sentiment <> 'Neutral'"""

RETRAIN_AND_DEPLOY = f"""
WITH RECURSIVE {sql.EXAMPLES}, {sql.single_run_cte()}, {sql.gradient_descent_cte()}, {sql.FILTERED_POSTS}, {sql.features_cte("kept")},
classified AS ({sql.score_query("kept", "trained")}) {_TIMELINE}"""

STREAM_CLASSIFY = (
    f"WITH {sql.CLASSIFIED} SELECT post_id, batch_no, score, sentiment FROM classified"
)

CLASSIFIED_SINK = f"""WITH {sql.CLASSIFIED}
SELECT post_id, batch_no, content, sentiment, score FROM classified WHERE sentiment <> 'Neutral'"""

STREAM_RUNNING_TOTALS = f"""WITH {_BATCHES}
SELECT * EXCLUDE (epoch_hour), (sum(n_total) OVER so_far)::BIGINT AS all_total,
       (sum(n_positive) OVER so_far)::BIGINT AS all_positive, (sum(n_negative) OVER so_far)::BIGINT AS all_negative,
       (sum(n_neutral) OVER so_far)::BIGINT AS all_neutral
FROM batches WINDOW so_far AS (ORDER BY batch_no)"""

STREAM_SKIP_EMPTY = f"""WITH {sql.FILTERED_POSTS}
SELECT batch_no, n_received, batch_no NOT IN (SELECT batch_no FROM kept) AS is_skipped
FROM (SELECT {sql.period("received_at", 15)} AS batch_no, count(*) AS n_received FROM posts GROUP BY ALL)"""

STREAM_TIMELINE_CHANGES = f"""WITH {_BATCHES}
SELECT batch_no, epoch_hour, {sql.hour_label("epoch_hour")} AS hour_label,
       if(row_number() OVER so_far = 1, 'added', 'changed') AS change_kind,
       (sum(n_positive) OVER so_far)::BIGINT AS n_positive, (sum(n_negative) OVER so_far)::BIGINT AS n_negative
FROM batches WINDOW so_far AS (PARTITION BY epoch_hour ORDER BY batch_no)"""

STREAM_EVENT_TIME_COUNTS = f"""WITH {sql.CLASSIFIED},
written AS (
    SELECT {sql.period("coalesce(created_at, received_at)", 3600)} AS epoch_hour,
           if(epoch_us(received_at) - epoch_us(created_at) > 3600000000, 'late', sentiment) AS sentiment
    FROM classified)
SELECT * REPLACE (n_total - n_late AS n_total)
FROM (SELECT epoch_hour, {sql.COUNT_SENTIMENTS}, count(*) FILTER (sentiment = 'late') AS n_late FROM written
      GROUP BY epoch_hour)"""

STREAM_SLIDING_SENTIMENT = f"""WITH {sql.CLASSIFIED}
SELECT window_start, {sql.COUNT_SENTIMENTS}, avg(score) AS mean_score,
       (n_positive - n_negative) / n_total AS net_sentiment
FROM (SELECT 900 * ({sql.period("received_at", 900)} - unnest(range(4))) AS window_start, score, sentiment
      FROM classified)
GROUP BY window_start"""

STREAM_NEGATIVE_EPISODES = f"""WITH {sql.CLASSIFIED},
gloomy AS (
    SELECT {sql.period("received_at", 300)} AS slot, {sql.COUNT_SENTIMENTS} FROM classified GROUP BY slot
    HAVING n_negative >= 5 AND n_negative >= 2 * n_positive)
SELECT 300 * min(slot) AS start_unix, 300 * (max(slot) + 1) AS end_unix, {sql.SUM_COUNTS}
FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) AS episode FROM gloomy) GROUP BY episode"""

STREAM_RUNNING_IDF = f"""WITH {sql.FILTERED_POSTS}, {sql.features_cte("kept")},
rows_so_far AS (SELECT scope, sum(count(*)) OVER (ORDER BY scope) AS m FROM kept GROUP BY scope),
df_so_far AS (SELECT scope, bucket, sum(df) OVER (PARTITION BY bucket ORDER BY scope) AS df FROM kept_idf),
running AS (
    SELECT id, bucket, tf * ln((m + 1) / (df + 1)) AS x
    FROM kept_tf JOIN rows_so_far USING (scope) JOIN df_so_far USING (scope, bucket))
SELECT post_id, batch_no, score, sentiment FROM ({sql.score_query("kept", _LIVE, "running")})"""

STREAM_ONLINE_SVM = f"""
WITH RECURSIVE examples AS MATERIALIZED (
    SELECT row_id AS id, content, if(sentiment = 4, 1, -1) AS y, {sql.period("posted_at", 86400)} AS epoch_day,
           dense_rank() OVER (ORDER BY epoch_day)::INTEGER AS scope
    FROM corpus WHERE subset = 'train' AND sentiment IN (0, 4) AND posted_at IS NOT NULL),
{sql.features_cte("examples")},
days AS MATERIALIZED (SELECT scope, epoch_day, count(*) AS m FROM examples GROUP BY ALL),
vectors AS MATERIALIZED (SELECT id, scope, y, bucket, x FROM examples JOIN examples_features USING (id, scope)),
before_day AS (
    SELECT DISTINCT 1 AS scope, bucket, 0::DOUBLE AS weight FROM vectors
    UNION ALL (
        WITH latest AS MATERIALIZED (SELECT * FROM before_day),
        inside AS (SELECT id FROM vectors JOIN latest USING (scope, bucket) GROUP BY id HAVING sum(y * x * weight) < 1),
        pull AS (SELECT bucket, sum(y * x) AS s FROM vectors JOIN inside USING (id) GROUP BY bucket)
        SELECT scope + 1, bucket, (1 - 0.01 / sqrt(scope)) * weight + coalesce(s, 0) / sqrt(scope) / m
        FROM latest JOIN days USING (scope) LEFT JOIN pull USING (bucket))),
scores AS (SELECT id, sum(x * weight) AS score FROM vectors JOIN before_day USING (scope, bucket) GROUP BY id),
norms AS (SELECT scope - 1 AS scope, sqrt(sum(weight * weight)) AS norm FROM before_day GROUP BY before_day.scope)
SELECT {sql.format_epoch_day("epoch_day")} AS utc_day, scope AS step, count(*) AS n_examples,
       count(*) FILTER ((coalesce(score, 0) > 1e-12) = (y = 1)) AS n_correct, coalesce(norm, 0) AS weight_norm
FROM examples LEFT JOIN scores USING (id) LEFT JOIN norms USING (scope) GROUP BY ALL"""
