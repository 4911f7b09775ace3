"""DuckDB reference queries for the ``cleaning`` plans."""

from moodwire.plans import inputs_sql as sql

_POSTS = "(SELECT post_id, coalesce(text, '') AS raw, string_split(raw, ' ') AS pieces FROM posts)"
_TOKEN_LIST = "coalesce(string_agg(token, ' ' ORDER BY position), '') AS tokens, count(token)::INTEGER AS n_tokens"


def _cleaned(expression: str) -> str:
    return f"SELECT post_id, {expression} AS cleaned FROM {_POSTS}"


def _drop_tokens_with_prefix(prefix: str) -> str:
    filtered_tokens = (
        f"[piece FOR piece IN pieces IF NOT starts_with(lower(piece), '{prefix}')]"
    )
    return _cleaned(
        f"ltrim(coalesce(array_to_string({filtered_tokens}, ' '), ''), ' ')"
    )


TOKENIZE_POSTS = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS id, post_id, text AS content FROM posts),
{sql.tokens_cte("texts")}
SELECT post_id, {_TOKEN_LIST} FROM texts LEFT JOIN texts_tokens USING (id) GROUP BY id, post_id"""

TOKENIZE_CORPUS = f"""WITH {sql.ALL_TEXTS}, {sql.tokens_cte("texts")}
SELECT id AS row_id, {_TOKEN_LIST} FROM texts LEFT JOIN texts_tokens USING (id) GROUP BY id"""

REMOVE_STOP_WORDS = f"""WITH {sql.ALL_TEXTS}, {sql.tokens_cte("texts")}
SELECT id AS row_id, coalesce(string_agg(token, ' ' ORDER BY position) FILTER (word IS NULL), '') AS terms,
       (count(token) - count(word))::INTEGER AS n_terms, count(word)::INTEGER AS n_removed
FROM texts LEFT JOIN texts_tokens USING (id) LEFT JOIN stop_words ON token = word GROUP BY id"""

LOWER_TRIM = _cleaned(sql.lower_trim("raw"))

DROP_MENTIONS = _drop_tokens_with_prefix("@")

DROP_LINKS = _drop_tokens_with_prefix("http")

STRIP_EMOJI = _cleaned(f"regexp_replace(raw, '{sql.EMOJI}', '', 'g')")

STRIP_HASH_MARKS = _cleaned("replace(raw, '#', '')")

COLLAPSE_REPEATS = f"""
SELECT post_id, {sql.collapse_repeats("characters")} AS cleaned
FROM (SELECT post_id, string_split(raw, '') AS characters FROM {_POSTS})"""

STRIP_TRAILING_PUNCTUATION = _cleaned(sql.strip_trailing_punctuation("raw"))

SPLIT_TOKENS = f"""
SELECT post_id, len(pieces)::INTEGER AS n_pieces, list_max([length(p) FOR p IN pieces])::INTEGER AS longest_piece
FROM {_POSTS}"""

DROP_EMPTY_TOKENS = f"""
SELECT post_id, coalesce(array_to_string(filled, ' '), '') AS tokens, len(filled)::INTEGER AS n_tokens
FROM (SELECT post_id, [piece FOR piece IN pieces IF piece <> ''] AS filled FROM {_POSTS})"""
