"""Straightforward DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next
          FROM worded)
    WHERE next IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY 1, 2
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([two[1] * two[2] FOR two IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
"""

WHITENING_DEVIATIONS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), fitted AS (
    SELECT DISTINCT vector FROM vectors
), sums AS (
    SELECT dimension, count(*) AS n, sum(x) AS total
    FROM (SELECT generate_subscripts(vector, 1) AS dimension, unnest(vector) AS x FROM fitted)
    GROUP BY 1
)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM (SELECT vec_id, generate_subscripts(vector, 1) AS dimension, unnest(vector) AS x FROM vectors)
JOIN sums USING (dimension)
GROUP BY 1, 2
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM (SELECT filter_order, unnest(['A', 'B', 'C', 'D', 'E']) AS letter FROM orders)
    WHERE NOT contains(filter_order, letter)
), worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged,
         (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5)
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM steps
    GROUP BY 1, 2, 3
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
"""

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(
                body,
                '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)',
                2) IF length(value) >= 6]) AS n_assign,
       len(regexp_extract_all(body, 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(body, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""
