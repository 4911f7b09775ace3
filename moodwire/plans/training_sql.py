"""DuckDB SQL equivalents of the ``training`` plans. Gradient descent is implemented as a recursive CTE."""

from moodwire.plans import inputs_sql as sql

_ZERO_WEIGHTS_CTE = "initial AS (SELECT DISTINCT run, bucket, 0 AS weight FROM vectors)"
_N_CORRECT = "count(*) FILTER ((coalesce(score, 0) > 1e-12) = (label = 1))"

# Reads ``trials (id, run, label, is_training)`` and their features, trains a model per run and scores its holdout rows.
_TRIAL_CTES = f"""{sql.tfidf_cte("trials")},
vectors AS MATERIALIZED (
    SELECT run, id, 2 * label - 1 AS y, bucket, x FROM trials JOIN trials_features USING (id) WHERE is_training),
runs AS (SELECT run, count(*) AS m, penalty::DOUBLE AS penalty FROM trials WHERE is_training GROUP BY ALL),
{_ZERO_WEIGHTS_CTE}, {sql.gradient_descent_cte()},
held_out AS (
    SELECT run, id, label, sum(x * weight) AS score
    FROM trials LEFT JOIN trials_features USING (id) LEFT JOIN trained USING (run, bucket)
    WHERE NOT is_training GROUP BY ALL)"""

SVM_TRAIN = f"WITH RECURSIVE {sql.EXAMPLES}, {sql.single_run_cte()}, {sql.gradient_descent_cte()} SELECT bucket, weight FROM trained"

SVM_TEST_ACCURACY = f"""WITH RECURSIVE {sql.EXAMPLES}, {sql.single_run_cte()}, {sql.gradient_descent_cte()}
SELECT {sql.ACCURACY} FROM ({sql.score_query("examples", "trained")}) WHERE subset = 'test'"""

MODEL_SAVE = f"""WITH RECURSIVE {sql.EXAMPLES}, {sql.single_run_cte()}, {sql.gradient_descent_cte(iterations=3)}
SELECT 'draft' AS model_name, 'linear_svm' AS model_kind, '1.0' AS format_version, 262144 AS num_features,
       2 AS num_classes, count(*) AS n_weights, sqrt(sum(weight * weight)) AS weight_norm
FROM trained GROUP BY run"""

SVM_TRAINING_CURVE = f"""WITH RECURSIVE {sql.EXAMPLES}, {sql.single_run_cte()}, {sql.gradient_descent_cte(tolerance=0)},
norms AS (SELECT step, sqrt(sum(weight * weight)) AS norm FROM steps GROUP BY step),
scores AS (SELECT step, id, sum(x * weight) AS score FROM examples_features JOIN steps USING (bucket) GROUP BY ALL)
SELECT step, avg(greatest(0, 1 - (2 * label - 1) * coalesce(score, 0))) FILTER (subset = 'train') AS hinge_loss,
       coalesce(any_value(norm), 0) AS weight_norm, hinge_loss + 0.005 * weight_norm * weight_norm AS objective,
       count(*) FILTER (subset = 'train' AND (coalesce(score, 0) > 1e-12) = (label = 1)) AS n_train_correct,
       count(*) FILTER (subset = 'test' AND (coalesce(score, 0) > 1e-12) = (label = 1)) AS n_test_correct
FROM (SELECT id, subset, label, unnest(range(1, 101))::INTEGER AS step FROM examples)
LEFT JOIN norms USING (step) LEFT JOIN scores USING (step, id)
GROUP BY step HAVING bool_or(subset = 'train')"""

SVM_CROSS_VALIDATION = f"""WITH RECURSIVE {sql.EXAMPLES},
grid AS (
    SELECT run, ['0.001', '0.01', '0.1'][run // 3 + 1] AS penalty, (run % 3)::INTEGER AS fold FROM range(9) r(run)),
trials AS MATERIALIZED (
    SELECT row_number() OVER () AS id, row_id, run, penalty, label, (row_id % 3 + 3) % 3 <> fold AS is_training,
           concat(run, is_training) AS scope
    FROM (SELECT row_id, label, unnest(range(9)) AS run FROM examples WHERE subset = 'train') JOIN grid USING (run)),
trials_terms AS (SELECT trials.id, bucket FROM trials JOIN examples_terms ON row_id = examples_terms.id),
{_TRIAL_CTES},
results AS (
    SELECT penalty, fold, count(id) AS n_examples, {_N_CORRECT} AS n_correct
    FROM grid LEFT JOIN held_out USING (run) GROUP BY ALL)
SELECT *, penalty = (
    SELECT penalty FROM results GROUP BY penalty ORDER BY sum(n_correct) DESC, penalty::DOUBLE DESC LIMIT 1) AS is_best
FROM results"""

SVM_FEATURE_VARIANTS = f"""WITH RECURSIVE {sql.EXAMPLES},
variants AS (SELECT ['base', 'keep_stop_words', 'pairs', 'narrow'] AS names),
phrases AS MATERIALIZED (
    SELECT unnest(['base', 'narrow']) AS run, id AS row_id, term FROM examples_terms
    UNION ALL SELECT unnest(['keep_stop_words', 'pairs']), id, token FROM examples_tokens
    UNION ALL SELECT 'pairs', id, token || ' ' || lead(token) OVER (PARTITION BY id ORDER BY position) AS pair
        FROM examples_tokens QUALIFY pair IS NOT NULL),
{sql.buckets_cte("phrases")},
trials AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, 0.01 AS penalty, subset = 'train' AS is_training, run || subset AS scope
    FROM (SELECT row_id, subset, label, unnest((SELECT names FROM variants)) AS run FROM examples)),
trials_terms AS (
    SELECT id, if(run = 'narrow', bucket % 4096, bucket) AS bucket
    FROM trials JOIN phrases USING (run, row_id) JOIN phrases_buckets USING (term)),
{_TRIAL_CTES}
SELECT run AS variant, coalesce(n, 0) AS n_buckets, count(id) AS n_test, {_N_CORRECT} AS n_correct,
       100 * n_correct / nullif(n_test, 0) AS accuracy_pct
FROM (SELECT unnest(names) AS run FROM variants)
LEFT JOIN (SELECT run, count(*) AS n FROM initial GROUP BY run) USING (run) LEFT JOIN held_out USING (run)
GROUP BY run, n"""

SVM_WARM_START = f"""
WITH RECURSIVE {sql.CSV_EXAMPLES}, {sql.single_run_cte(start=sql.saved_weights("live"))}, {sql.gradient_descent_cte()}
SELECT bucket, initial.weight AS old_weight, trained.weight FROM initial JOIN trained USING (bucket)"""

NAIVE_BAYES_BASELINE = f"""WITH {sql.EXAMPLES},
training AS (SELECT id, label FROM examples WHERE subset = 'train'),
evidence AS (
    SELECT bucket, ln(((t1 + 1) / (sum(t1) OVER () + count(*) OVER ()))
                      / ((t0 + 1) / (sum(t0) OVER () + count(*) OVER ()))) AS log_ratio
    FROM (SELECT bucket, sum(label) AS t1, sum(1 - label) AS t0 FROM training JOIN examples_terms USING (id)
          GROUP BY bucket)),
odds AS (
    SELECT row_id, label, coalesce(sum(log_ratio), 0)
           + (SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1)) FROM training) AS total
    FROM examples LEFT JOIN examples_terms USING (id) LEFT JOIN evidence USING (bucket)
    WHERE subset = 'test' GROUP BY row_id, label)
SELECT row_id, label, {sql.snap_to_zero("total")} AS log_odds, (total > 1e-12)::INTEGER AS predicted FROM odds"""
