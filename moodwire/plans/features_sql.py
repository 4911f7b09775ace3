"""DuckDB reference queries for the ``features`` plans."""

from moodwire.plans.inputs_sql import (
    ALL_TEXTS,
    EXAMPLES,
    FILTERED_POSTS,
    format_epoch_day,
    features_cte,
    saved_weights,
    terms_cte,
)

_TERM_COUNTS = f"""{ALL_TEXTS}, {terms_cte("texts")},
term_counts AS (
    SELECT bucket, term, count(*) AS n, row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, term) AS rank
    FROM texts_terms GROUP BY bucket, term)"""

HASHED_TERM_FREQUENCY = f"""WITH {ALL_TEXTS}, {terms_cte("texts")}
SELECT id AS row_id, bucket, count(*) AS tf FROM texts_terms GROUP BY ALL"""

IDF_FIT = f"WITH {EXAMPLES} SELECT scope AS subset, bucket, m AS n_examples, df, idf FROM examples_idf"

TFIDF_TRANSFORM = f"WITH {EXAMPLES} SELECT id AS row_id, bucket, tf, x AS tfidf FROM examples_features"

FEATURIZE_CORPUS = f"""WITH {ALL_TEXTS}, {features_cte("texts")}
SELECT id AS row_id, bucket, tf, x AS tfidf FROM texts_features"""

FEATURIZE_BATCHES = f"""WITH {FILTERED_POSTS}, {features_cte("kept")}
SELECT post_id, batch_no, bucket, tf, x AS tfidf FROM kept JOIN kept_features USING (id)"""

TRAINING_EXAMPLES = f"""WITH {EXAMPLES}
SELECT row_id, subset, label, coalesce(string_agg(bucket::VARCHAR, ' ' ORDER BY bucket), '') AS buckets,
       coalesce(sum(x), 0) AS x_sum, coalesce(sqrt(sum(x * x)), 0) AS x_norm
FROM examples LEFT JOIN examples_features USING (id) GROUP BY ALL"""

HASH_COLLISIONS = f"""WITH {_TERM_COUNTS}
SELECT bucket, count(*) AS n_terms, sum(n)::BIGINT AS n_occurrences, arg_min(term, rank) AS top_term,
       max(n) AS top_occurrences
FROM term_counts GROUP BY bucket HAVING count(*) > 1"""

TERM_POLARITY = f"""WITH {EXAMPLES},
training AS (SELECT id, label FROM examples WHERE subset = 'train')
SELECT term, count(DISTINCT id) FILTER (label = 1) AS n_positive, count(DISTINCT id) FILTER (label = 0) AS n_negative,
       ln((count(DISTINCT id) FILTER (label = 1) + 1) / (p - count(DISTINCT id) FILTER (label = 1) + 1))
       - ln((count(DISTINCT id) FILTER (label = 0) + 1) / (n - count(DISTINCT id) FILTER (label = 0) + 1)) AS log_odds
FROM (SELECT *, sum(label) OVER () AS p, sum(1 - label) OVER () AS n FROM training) JOIN examples_terms USING (id)
GROUP BY term, p, n"""

MODEL_TOP_TERMS = f"""WITH {_TERM_COUNTS},
strongest AS (
    SELECT if(weight > 0, 'Positive', 'Negative') AS side,
           row_number() OVER (PARTITION BY weight > 0 ORDER BY abs(weight) DESC, bucket)::INTEGER AS place, *
    FROM {saved_weights("live")} WHERE weight <> 0 QUALIFY place <= 50)
SELECT side, place, bucket, weight, term, coalesce(n, 0) AS n_occurrences
FROM strongest LEFT JOIN (FROM term_counts WHERE rank = 1) USING (bucket)"""

EXACT_VOCABULARY_SIZE = f"""WITH {FILTERED_POSTS}, {terms_cte("kept")},
dated AS (SELECT term, epoch_hour, {format_epoch_day("floor(epoch_hour / 24)")} AS day FROM kept JOIN kept_terms USING (id))
SELECT grain, period, count(*) AS n_occurrences, count(DISTINCT term) AS n_terms
FROM (SELECT term, unnest(['hour', 'day', 'all']) AS grain,
             unnest([printf('%s %02d', day, (epoch_hour % 24 + 24) % 24), day, 'all']) AS period FROM dated)
GROUP BY ALL"""
