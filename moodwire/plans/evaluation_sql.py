"""DuckDB reference queries for the ``evaluation`` plans."""

from moodwire.plans import inputs_sql as sql

_BOTH_MODELS = f"""{sql.SCORED_EXAMPLES},
both_models AS (
    SELECT 'live' AS model_name, * FROM scored
    UNION ALL SELECT 'candidate', * FROM ({sql.score_query("examples", sql.saved_weights("candidate"))}))"""


def _aggregate_by_subset(metrics: str) -> str:
    return f"WITH {sql.SCORED_EXAMPLES} SELECT subset, {metrics} FROM scored GROUP BY subset"


EVALUATE_SAVED_MODELS = f"""WITH {_BOTH_MODELS}
SELECT model_name, subset, {sql.QUALITY_METRICS} FROM both_models GROUP BY model_name, subset"""

SCORE_RANGE = _aggregate_by_subset(sql.SCORE_RANGE)

SCORE_SIGN_COUNTS = _aggregate_by_subset(sql.SIGN_COUNTS)

CONFUSION_MATRIX = _aggregate_by_subset(sql.CONFUSION_COUNTS)

ACCURACY_PERCENT = _aggregate_by_subset(f"count(*) AS n_examples, {sql.ACCURACY}")

LABEL_COUNTS = _aggregate_by_subset(sql.LABEL_COUNTS)

RANKING_QUALITY = f"""WITH {_BOTH_MODELS},
ranked AS (
    SELECT model_name, subset, label, avg(label) OVER (same_group ORDER BY round(score, 9) DESC) AS share_above,
           (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM both_models
    WINDOW same_group AS (PARTITION BY model_name, subset),
           rising AS (PARTITION BY model_name, subset ORDER BY round(score, 9)))
SELECT model_name, subset, count(*) AS n_examples,
       (sum(middle_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
           AS roc_auc,
       avg(share_above) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY ALL"""

GAIN_AND_STANDARD_ERROR = f"""WITH {_BOTH_MODELS}
SELECT count(*) AS n_examples, avg(gain) AS gain_pct, stddev_pop(gain) / sqrt(count(*)) AS standard_error
FROM (SELECT sum(if(model_name = 'live', -100, 100) * ((score > 0) = (label = 1))::INTEGER) AS gain
      FROM both_models WHERE subset = 'test' GROUP BY id)"""

ACCURACY_BY_TOPIC = f"""WITH {sql.SCORED_EXAMPLES}
SELECT coalesce(topic, '') AS topic, count(*) AS n_examples, {sql.CONFUSION_COUNTS}, {sql.ACCURACY}
FROM scored WHERE subset = 'test' GROUP BY 1"""

WORST_ERRORS = f"""WITH {sql.SCORED_EXAMPLES}
SELECT row_id, subset, if(label = 0, 'false_positive', 'false_negative') AS error_kind,
       row_number() OVER (PARTITION BY subset, label ORDER BY round(abs(score), 9) DESC, row_id)::INTEGER AS place,
       score, content
FROM scored WHERE (label = 0 AND score > 0) OR (label = 1 AND score <= 0) QUALIFY place <= 50"""

THREE_WAY_CONFUSION = f"""
WITH texts AS (
    SELECT row_id AS id, content, 0 AS scope, ['Negative', 'Neutral', 'Positive'][sentiment // 2 + 1] AS truth
    FROM corpus WHERE subset = 'test' AND sentiment IN (0, 2, 4)),
{sql.features_cte("texts")}, {sql.SENTIMENT_PAIRS}
SELECT one AS actual, other AS predicted, count(id) AS n_rows,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY one), 0) AS share_of_actual
FROM sentiment_pairs LEFT JOIN ({sql.score_query("texts", sql.saved_weights("live"))}) ON one = truth AND other = sentiment
GROUP BY one, other"""

NEUTRAL_BAND_SWEEP = f"""WITH {sql.SCORED_EXAMPLES},
bands AS (
    SELECT band, (band // 11 - 10)::INTEGER AS low_tenths, (band % 11)::INTEGER AS high_tenths FROM range(121) r(band))
SELECT low_tenths, high_tenths, count(*) FILTER (score > high_tenths / 10) AS n_positive,
       count(*) FILTER (score < low_tenths / 10) AS n_negative, count(score) - n_positive - n_negative AS n_neutral,
       count(*) FILTER (if(label = 1, score > high_tenths / 10, score < low_tenths / 10)) AS n_correct,
       (n_positive + n_negative) / nullif(count(score), 0) AS coverage,
       n_correct / nullif(n_positive + n_negative, 0) AS polar_accuracy
FROM bands LEFT JOIN (SELECT score, label, unnest(range(121)) AS band FROM scored WHERE subset = 'test') USING (band)
GROUP BY low_tenths, high_tenths"""

NEUTRAL_BAND_TUNING = f"""WITH {sql.SCORED_EXAMPLES},
selections AS (
    SELECT if(score > 0, 'Positive', 'Negative') AS side, k::INTEGER AS hundredths,
           count(*) FILTER (subset = 'train') AS n_train_selected,
           count(*) FILTER (subset = 'train' AND (score > 0) = (label = 1)) AS n_train_right,
           count(*) FILTER (subset = 'test') AS n_test_selected,
           count(*) FILTER (subset = 'test' AND (score > 0) = (label = 1)) AS n_test_right
    FROM (SELECT subset, label, score, unnest(range(501)) AS k FROM scored) WHERE abs(score) > k / 100 GROUP BY ALL),
wanted AS (SELECT side, unnest([80, 85, 90]) AS target_pct FROM (SELECT unnest(['Positive', 'Negative']) AS side))
SELECT wanted.*, selections.* EXCLUDE (side)
FROM wanted LEFT JOIN selections
    ON wanted.side = selections.side AND n_train_selected > 0 AND 100 * n_train_right >= target_pct * n_train_selected
QUALIFY row_number() OVER (PARTITION BY wanted.side, target_pct ORDER BY hundredths) = 1"""
