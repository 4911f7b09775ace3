"""DuckDB reference implementations of the queries expressible in SQL, used by the tests to verify results."""

URL_VERDICTS = """
WITH rules(action, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), rests AS (
    SELECT page_id, split_part(split_part(rest, '?', 1), '#', 1) AS rest
    FROM (SELECT page_id, if(instr(url, '://') > 0, url[instr(url, '://') + 3:], '') AS rest FROM pages)
), urls AS (
    SELECT page_id,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           rest[length(split_part(rest, '/', 1)) + 1:] AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_sum(list_transform(list_zip(query.vector, other.vector), lambda pair: pair[1] * pair[2])) AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id % 20 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
