"""Shared CTEs and SQL fragments used to build the DuckDB reference queries for the plans.

They reimplement each definition in plain SQL and share no code with the Spark implementation, so the tests compare
two independent implementations. Input tables must be registered as views with the same names.
"""

from __future__ import annotations

EMOJI = (
    r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}\x{200D}\x{20E3}]"
)

COUNT_SENTIMENTS = """count(*) AS n_total,
    count(*) FILTER (sentiment = 'Positive') AS n_positive,
    count(*) FILTER (sentiment = 'Negative') AS n_negative,
    count(*) FILTER (sentiment = 'Neutral') AS n_neutral"""

SUM_COUNTS = """coalesce(sum(n_total), 0)::BIGINT AS n_total,
    coalesce(sum(n_positive), 0)::BIGINT AS n_positive,
    coalesce(sum(n_negative), 0)::BIGINT AS n_negative,
    coalesce(sum(n_neutral), 0)::BIGINT AS n_neutral"""

CONFUSION_COUNTS = """count(*) FILTER (score > 0 AND label = 1) AS tp, count(*) FILTER (score > 0 AND label = 0) AS fp,
    count(*) FILTER (score <= 0 AND label = 0) AS tn, count(*) FILTER (score <= 0 AND label = 1) AS fn"""
LABEL_COUNTS = "count(*) FILTER (label = 1) AS n_label_positive, count(*) FILTER (label = 0) AS n_label_negative"
SCORE_RANGE = "min(score) AS min_score, max(score) AS max_score"
SIGN_COUNTS = "count(*) FILTER (score > 0) AS n_score_positive, count(*) FILTER (score < 0) AS n_score_negative"
ACCURACY = (
    "100 * count(*) FILTER ((score > 0) = (label = 1)) / count(*) AS accuracy_pct"
)
QUALITY_METRICS = f"count(*) AS n_examples, {LABEL_COUNTS}, {SCORE_RANGE}, {SIGN_COUNTS}, {CONFUSION_COUNTS}, {ACCURACY}"

SENTIMENT_PAIRS = """sentiment_pairs AS (
    SELECT one, unnest(['Positive', 'Negative', 'Neutral']) AS other
    FROM (SELECT unnest(['Positive', 'Negative', 'Neutral']) AS one))"""


def period(timestamp: str, seconds: int) -> str:
    return f"floor(floor(epoch_us({timestamp}) / 1e6) / {seconds})::BIGINT"


def format_epoch_day(epoch_day: str) -> str:
    return f"(DATE '1970-01-01' + ({epoch_day})::INTEGER)::VARCHAR"


def hour_label(hour: str) -> str:
    start = f"({hour} % 24 + 24) % 24"
    end = f"({hour} % 24 + 25) % 24"
    return f"concat({format_epoch_day(f'floor({hour} / 24)')}, ' - ', {start}, ':00 to ', {end}, ':00')"


def is_nan(value: str) -> str:
    """Return a predicate that detects NaN by casting to a string.

    Parquet statistics exclude NaN, and DuckDB constant-folds ``isnan`` to false when they show a finite range.
    """
    return f"ends_with({value}::VARCHAR, 'nan')"


def sentiment(score: str) -> str:
    return f"""CASE WHEN {score} BETWEEN -0.2::DOUBLE AND 0.3::DOUBLE THEN 'Neutral'
        WHEN {score} > 0.3::DOUBLE AND NOT {is_nan(score)} THEN 'Positive' ELSE 'Negative' END"""


def snap_to_zero(value: str) -> str:
    return f"if(abs({value}) <= 1e-12, 0, {value})"


def lower_trim(text: str) -> str:
    return rf"regexp_replace(lower({text}), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def collapse_repeats(chars_col: str) -> str:
    """Return an expression that collapses consecutive repeated characters.

    Takes a column holding a list of characters because DuckDB regular expressions do not support backreferences.
    """
    predicate = f"lambda c, i: i = 1 OR c <> {chars_col}[i - 1] OR unicode(c) > 65535"
    return f"coalesce(array_to_string(list_filter({chars_col}, {predicate}), ''), '')"


def strip_trailing_punctuation(text: str) -> str:
    return rf"regexp_replace({text}, '\p{{P}}([\t-\r]|[\x{{85}}\x{{2028}}\x{{2029}}]?( |$))', '\1', 'g')"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} + ({value} >> {32 - bits}))"


def _xor_shift(value: str, bits: int) -> str:
    return f"xor({value}, {value} >> {bits})"


def tokens_cte(source: str) -> str:
    """Build the ``<source>_tokens (id, position, token)`` CTE from a source with ``content`` and a unique ``id``."""
    raw_tokens = f"""string_split({lower_trim("coalesce(content, '')")}, ' ')"""
    return f"""{source}_pieces AS MATERIALIZED (
    SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position
    FROM (SELECT id, {raw_tokens} AS pieces FROM {source})),
{source}_cleaned AS MATERIALIZED (
    SELECT piece, {strip_trailing_punctuation(collapse_repeats("characters"))} AS token
    FROM (SELECT piece, string_split(replace(regexp_replace(piece, '{EMOJI}', '', 'g'), '#', ''), '') AS characters
          FROM (SELECT DISTINCT piece FROM {source}_pieces)
          WHERE NOT starts_with(piece, '@') AND NOT starts_with(piece, 'http'))),
{source}_tokens AS MATERIALIZED (
    SELECT id, position, token FROM {source}_pieces JOIN {source}_cleaned USING (piece) WHERE token <> '')"""


def buckets_cte(source: str) -> str:
    """Build the ``<source>_buckets (term, bucket)`` CTE, which hashes each term to a feature bucket.

    Uses MurmurHash3 with seed 42, mixing in each trailing byte as a signed block.
    """
    mix_k1 = _multiply_uint32(
        _rotate_left(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
    )
    mix_h1 = f"({_rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}::UBIGINT) % 4294967296::UBIGINT"
    return f"""{source}_bytes AS MATERIALIZED (
    SELECT term, list_transform(regexp_extract_all(hex(encode(term)), '..'), lambda b: ('0x' || b)::BIGINT) AS b,
           strlen(term) // 4 AS n_full
    FROM (SELECT DISTINCT term FROM {source})),
{source}_mixed AS MATERIALIZED (
    SELECT term, xor(list_reduce(list_transform(blocks, lambda block: {mix_k1}), lambda h, k: {mix_h1}, 42::UBIGINT),
                     strlen(term)::UBIGINT) AS h
    FROM (SELECT term, list_concat(
              [b[4 * i + 1] + (b[4 * i + 2] << 8) + (b[4 * i + 3] << 16) + (b[4 * i + 4] << 24) FOR i IN range(n_full)],
              [if(rest > 127, rest + 4294967040, rest) FOR rest IN b[4 * n_full + 1:]])::UBIGINT[] AS blocks
          FROM {source}_bytes)),
{source}_buckets AS MATERIALIZED (
    SELECT term, ({_xor_shift("h2", 16)} % 262144)::INTEGER AS bucket
    FROM (SELECT term, {_multiply_uint32(_xor_shift("h", 16), 0x85EBCA6B)} AS h1, {_multiply_uint32(_xor_shift("h1", 13), 0xC2B2AE35)} AS h2
          FROM {source}_mixed))"""


def terms_cte(source: str) -> str:
    """Build the ``<source>_terms (id, position, term, bucket)`` CTE, along with the CTEs from ``tokens_cte``."""
    return f"""{tokens_cte(source)},
{source}_words AS (
    SELECT id, position, token AS term FROM {source}_tokens ANTI JOIN stop_words ON token = word),
{buckets_cte(f"{source}_words")},
{source}_terms AS MATERIALIZED (SELECT * FROM {source}_words JOIN {source}_words_buckets USING (term))"""


def tfidf_cte(source: str) -> str:
    """Build ``<source>_idf`` and ``<source>_features (id, scope, bucket, tf, idf, x)`` from ``<source>_terms``."""
    return f"""{source}_tf AS MATERIALIZED (
    SELECT id, scope, bucket, count(*) AS tf FROM {source}_terms JOIN {source} USING (id) GROUP BY ALL),
{source}_idf AS MATERIALIZED (
    SELECT scope, bucket, m, df, ln((m + 1) / (df + 1)) AS idf
    FROM (SELECT scope, bucket, count(*) AS df FROM {source}_tf GROUP BY ALL)
    JOIN (SELECT scope, count(*) AS m FROM {source} GROUP BY ALL) USING (scope)),
{source}_features AS MATERIALIZED (
    SELECT id, scope, bucket, tf, idf, tf * idf AS x FROM {source}_tf JOIN {source}_idf USING (scope, bucket))"""


def features_cte(source: str) -> str:
    """Build all CTEs from tokenization to TF-IDF for a source with ``id``, ``content`` and an IDF ``scope``."""
    return f"{terms_cte(source)},\n{tfidf_cte(source)}"


def saved_weights(model_name: str) -> str:
    return (
        f"(SELECT bucket, weight FROM model_weights WHERE model_name = '{model_name}')"
    )


def score_query(source: str, weights: str, features: str | None = None) -> str:
    """Build a query that adds ``score`` and ``sentiment`` columns to the source rows."""
    return f"""SELECT {source}.*, coalesce(total, 0) AS score, {sentiment("coalesce(total, 0)")} AS sentiment
    FROM {source} LEFT JOIN (
        SELECT id, sum(x * weight) AS total FROM {features or f"{source}_features"} JOIN {weights} USING (bucket)
        GROUP BY id) USING (id)"""


def filtered_posts_cte(posts: str, batch_time: str = "received_at") -> str:
    return f"""kept AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, coalesce(text, '') AS content, {period(batch_time, 15)} AS batch_no,
           {period("received_at", 3600)} AS epoch_hour, batch_no AS scope
    FROM {posts} WHERE lang = 'en' AND is_retweet IS NOT TRUE AND NOT starts_with(coalesce(text, ''), 'RT'))"""


def classified_posts_cte(posts: str, batch_time: str = "received_at") -> str:
    scoring_sql = score_query("kept", saved_weights("live"))
    return f"{filtered_posts_cte(posts, batch_time)},\n{features_cte('kept')},\nclassified AS MATERIALIZED ({scoring_sql})"


def gradient_descent_cte(iterations: int = 100, tolerance: float = 0.001) -> str:
    """Build the gradient descent CTEs: ``steps (run, step, bucket, weight)`` and the final weights, ``trained``.

    Reads ``runs (run, m, penalty)``, ``vectors (run, id, y, bucket, x)`` and ``initial (run, bucket, weight)``.
    Requires ``WITH RECURSIVE``.
    """
    return f"""steps AS (
    SELECT run, 0 AS step, bucket, weight::DOUBLE AS weight, 0::DOUBLE AS moved FROM initial
    UNION ALL (
        WITH latest AS MATERIALIZED (SELECT * FROM steps),
        going AS (
            SELECT run FROM latest GROUP BY run
            HAVING max(step) < {iterations} AND (max(step) < 2
                OR sqrt(sum(moved * moved)) >= {tolerance} * greatest(sqrt(sum(weight * weight)), 1))),
        inside AS (
            SELECT run, id FROM vectors JOIN latest USING (run, bucket) GROUP BY run, id
            HAVING sum(y * x * weight) < 1),
        pull AS (SELECT run, bucket, sum(y * x) AS s FROM vectors JOIN inside USING (run, id) GROUP BY ALL)
        SELECT run, step + 1, bucket, updated, updated - weight
        FROM (SELECT *, (1 - penalty / sqrt(step + 1)) * weight + coalesce(s, 0) / sqrt(step + 1) / m AS updated
              FROM latest JOIN going USING (run) JOIN runs USING (run) LEFT JOIN pull USING (run, bucket)))),
trained AS MATERIALIZED (
    SELECT run, bucket, {snap_to_zero("arg_max(weight, step)")} AS weight FROM steps GROUP BY run, bucket)"""


def single_run_cte(
    start: str = "(SELECT 0 AS bucket, 0::DOUBLE AS weight LIMIT 0)",
) -> str:
    """Build the input CTEs for ``gradient_descent_cte`` from the training subset of ``examples``."""
    return f"""runs AS (
    SELECT 0 AS run, count(*) AS m, 0.01::DOUBLE AS penalty FROM examples WHERE subset = 'train' HAVING m > 0),
vectors AS MATERIALIZED (
    SELECT 0 AS run, id, 2 * label - 1 AS y, bucket, x
    FROM examples JOIN examples_features USING (id) WHERE subset = 'train'),
initial AS MATERIALIZED (
    SELECT 0 AS run, bucket, coalesce(weight, 0) AS weight
    FROM (SELECT DISTINCT bucket FROM vectors) FULL JOIN {start} USING (bucket))"""


FILTERED_POSTS = filtered_posts_cte("posts")
CLASSIFIED = classified_posts_cte("posts")

ALL_TEXTS = "texts AS (SELECT row_id AS id, content, 0 AS scope FROM corpus)"

EXAMPLES = f"""examples AS MATERIALIZED (
    SELECT row_id AS id, * EXCLUDE (sentiment), (sentiment = 4)::INTEGER AS label, subset AS scope
    FROM corpus WHERE sentiment IN (0, 4)),
{features_cte("examples")}"""

SCORED_EXAMPLES = f"{EXAMPLES},\nscored AS MATERIALIZED ({score_query('examples', saved_weights('live'))})"

NEW_COUNTS = f"""new_counts AS (
    SELECT {period("sent_at", 3600)} AS epoch_hour, n_total, n_positive, n_negative, n_neutral
    FROM (SELECT DISTINCT * FROM count_updates) WHERE n_total > 0)"""

MERGED_TIMELINE = f"""{NEW_COUNTS},
merged AS (SELECT epoch_hour, {SUM_COUNTS} FROM (FROM stored_hours UNION ALL BY NAME FROM new_counts) GROUP BY ALL)"""

_CSV_FIELD = '("([^"]|"")*"|[^",]*)'

CSV_LINES = f"""split_lines AS MATERIALIZED (
    SELECT *, if(regexp_full_match(raw_line, '{_CSV_FIELD}(,{_CSV_FIELD})*'),
                 [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(',' || raw_line, ',{_CSV_FIELD}', 1)], NULL) AS fields
    FROM corpus_lines),
headers AS (
    SELECT file_name, fields AS names FROM split_lines
    WHERE line_no = 1 AND len([1 FOR field IN fields IF field = 'sentiment']) = 1
        AND len([1 FOR field IN fields IF field = 'content']) = 1),
csv_lines AS MATERIALIZED (
    SELECT line_id, subset, fields[list_position(names, 'sentiment')] AS code,
           fields[list_position(names, 'content')] AS content,
           CASE WHEN names IS NULL THEN 'no_header' WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
                WHEN code NOT IN ('0', '4') THEN 'other_label' ELSE 'accepted' END AS status
    FROM split_lines LEFT JOIN headers USING (file_name) WHERE line_no <> 1)"""

CSV_EXAMPLES = f"""{CSV_LINES},
examples AS MATERIALIZED (
    SELECT line_id AS id, subset, subset AS scope, (code = '4')::INTEGER AS label, content
    FROM csv_lines WHERE status = 'accepted'),
{features_cte("examples")}"""


def _json_string(path: str) -> str:
    return f"if(json_type(message, '{path}') = 'VARCHAR', json_extract_string(message, '{path}'), NULL)"


def _json_integer(path: str) -> str:
    is_integer = f"json_type(message, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, TRY_CAST(json_extract_string(message, '{path}') AS BIGINT), NULL)"


JSON_OBJECT = "CASE WHEN NOT json_valid(payload) THEN NULL WHEN json_type(payload) = 'OBJECT' THEN payload END"

FEED = rf"""feed AS MATERIALIZED (
    SELECT line_id, received_at, {_json_integer("$.id")} AS post_id, {_json_string("$.text")} AS text,
           {_json_string("$.lang")} AS lang, {_json_integer("$.user.id")} AS author_id,
           epoch(try_strptime({_json_string("$.created_at")}, '%a %b %d %H:%M:%S %z %Y'))::BIGINT AS created_unix,
           coalesce(json_type(message, '$.retweeted_status') <> 'NULL', false) AS is_retweet,
           CASE WHEN NOT regexp_matches(payload, '[^\x00-\x20]') THEN 'blank' WHEN message IS NULL THEN 'malformed'
                WHEN post_id IS NOT NULL AND text IS NOT NULL THEN 'post' ELSE 'other' END AS kind
    FROM (SELECT *, {JSON_OBJECT} AS message FROM feed_lines))"""
