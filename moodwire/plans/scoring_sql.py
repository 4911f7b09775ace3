"""DuckDB SQL equivalents of the ``scoring`` plans."""

from moodwire.plans import inputs_sql as sql

_LIVE = sql.saved_weights("live")

_FROZEN = f"""{sql.CLASSIFIED}, {sql.SCORED_EXAMPLES},
frozen_features AS (
    SELECT id, bucket,
           tf * ln(((SELECT count(*) FROM examples WHERE subset = 'train') + 1) / (coalesce(df, 0) + 1)) AS x
    FROM kept_tf LEFT JOIN (SELECT bucket, df FROM examples_idf WHERE scope = 'train') USING (bucket)),
frozen AS ({sql.score_query("kept", _LIVE, "frozen_features")})"""

MODEL_LOAD_VALIDATE = f"""
WITH counted AS (
    SELECT model_name, count(*) AS n,
           count(*) FILTER (bucket NOT BETWEEN 0 AND 262143 OR isinf(weight) OR {sql.is_nan("weight")}) AS bad
    FROM model_weights GROUP BY ALL)
SELECT model_name,
       CASE WHEN model_kind IS NULL THEN 'no_metadata'
            WHEN model_kind <> 'linear_svm' OR format_version <> '1.0' THEN 'unknown_format'
            WHEN num_features <> 262144 OR num_classes <> 2 THEN 'wrong_shape'
            WHEN n IS NULL THEN 'no_weights' WHEN bad > 0 THEN 'bad_weights' ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_weights, coalesce(bad, 0) AS n_bad_weights
FROM saved_models FULL JOIN counted USING (model_name)"""

MODEL_LOAD = f"WITH {sql.SCORED_EXAMPLES} SELECT row_id, score FROM scored"

SVM_SCORE = (
    f"WITH {sql.SCORED_EXAMPLES} SELECT row_id, subset, label, score FROM scored"
)

ATTACH_SCORES = f"WITH {sql.SCORED_EXAMPLES} SELECT row_id, label, topic, author, content, score FROM scored"

SENTIMENT_FROM_SCORE = f"""
SELECT post_key, {sql.sentiment("coalesce(score, 0)")} AS sentiment FROM stored_posts"""

CLASSIFY_POSTS = (
    f"WITH {sql.CLASSIFIED} SELECT post_id, batch_no, score, sentiment FROM classified"
)

FILTER_NON_NEUTRAL = f"{CLASSIFY_POSTS} WHERE sentiment <> 'Neutral'"

CLASSIFY_TEXTS = f"""
WITH texts AS (SELECT doc_id AS id, text AS content, 0 AS scope FROM documents), {sql.features_cte("texts")}
SELECT id AS doc_id, score, sentiment FROM ({sql.score_query("texts", _LIVE)})"""

CLASSIFY_FROZEN_IDF = f"WITH {_FROZEN} SELECT post_id, score, sentiment FROM frozen"

EXPLAIN_SCORES = f"""WITH {sql.CLASSIFIED},
contributions AS (
    SELECT id, term, count(*) * weight * idf AS contribution
    FROM kept_terms JOIN kept_features USING (id, bucket) JOIN {_LIVE} USING (bucket) GROUP BY id, term, weight, idf)
SELECT post_id, batch_no, sentiment,
       row_number() OVER (PARTITION BY id ORDER BY round(abs(contribution), 9) DESC, term)::INTEGER AS place,
       term, contribution
FROM classified JOIN contributions USING (id) WHERE sentiment <> 'Neutral' AND contribution <> 0 QUALIFY place <= 3"""

IDF_SCOPE_DISAGREEMENT = f"""WITH {_FROZEN},
sizes AS (SELECT batch_no, pow(2, floor(log2(count(*))))::BIGINT AS size_class FROM kept GROUP BY ALL)
SELECT size_class, count(DISTINCT c.batch_no) AS n_batches, count(*) AS n_posts,
       count(*) FILTER (c.sentiment <> f.sentiment) AS n_changed,
       count(*) FILTER (c.sentiment <> f.sentiment AND 'Neutral' NOT IN (c.sentiment, f.sentiment)) AS n_opposite,
       avg(abs(c.score - f.score)) AS mean_abs_gap
FROM classified c JOIN sizes USING (batch_no) JOIN frozen f USING (id) GROUP BY ALL"""

COMPARE_MODELS = f"""WITH {sql.CLASSIFIED}, {sql.SENTIMENT_PAIRS},
moves AS (
    SELECT l.sentiment AS one, c.sentiment AS other, c.score - l.score AS shift
    FROM classified l JOIN ({sql.score_query("kept", sql.saved_weights("candidate"))}) c USING (id))
SELECT one AS live_sentiment, other AS candidate_sentiment, count(shift) AS n_posts, avg(shift) AS mean_shift
FROM sentiment_pairs LEFT JOIN moves USING (one, other) GROUP BY ALL"""

MODEL_COVERAGE = f"""WITH {sql.FILTERED_POSTS}, {sql.terms_cte("kept")},
per_post AS (
    SELECT id, epoch_hour, count(term) AS n, count(term) FILTER (coalesce(weight, 0) = 0) AS n_unknown
    FROM kept LEFT JOIN kept_terms USING (id) LEFT JOIN {_LIVE} USING (bucket) GROUP BY ALL)
SELECT epoch_hour, count(*) AS n_posts, sum(n)::BIGINT AS n_terms, sum(n_unknown)::BIGINT AS n_unknown_terms,
       count(*) FILTER (n = 0) AS n_without_terms, count(*) FILTER (n > 0 AND n = n_unknown) AS n_all_unknown,
       n_unknown_terms / nullif(n_terms, 0) AS unknown_share
FROM per_post GROUP BY epoch_hour"""

SCORE_DRIFT = f"""WITH {_FROZEN},
days AS (
    SELECT {sql.format_epoch_day("floor(epoch_hour / 24)")} AS utc_day, count(*) AS n_posts, avg(score) AS mean_score,
           histogram(greatest(least(floor(4 * score), 3), -4)::INTEGER) AS n_in_bin
    FROM frozen GROUP BY ALL),
baseline AS (SELECT greatest(least(floor(4 * score), 3), -4) AS bin FROM scored WHERE subset = 'train'),
shares AS (
    SELECT *, (coalesce(n_in_bin[k::INTEGER], 0) + 1) / (n_posts + 8) AS p,
           ((SELECT count(*) FROM baseline WHERE bin = k) + 1) / ((SELECT count(*) FROM baseline) + 8) AS q
    FROM (SELECT *, unnest(range(-4, 4)) AS k FROM days))
SELECT utc_day, n_posts, mean_score, sum((p - q) * ln(p / q)) AS drift FROM shares GROUP BY ALL"""
