"""DuckDB reference implementations of the SQL-expressible queries, used to check them in tests."""

TOP_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS BIGINT)
            AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

BACKOFF_SCORES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT *, lag(word) OVER doc AS previous, lag(word, 2) OVER doc AS earlier
    FROM words
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n_all,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS n1,
        count(previous) OVER (PARTITION BY previous, word)
            - count(previous) OVER (PARTITION BY previous, word, doc_id) AS n2,
        count(earlier) OVER (PARTITION BY earlier, previous, word)
            - count(earlier) OVER (PARTITION BY earlier, previous, word, doc_id) AS n3
    FROM ngrams
), scored AS (
    SELECT doc_id, CASE place WHEN 1 THEN n1 WHEN 2 THEN n2 ELSE n3 END = 0 AS backed_off,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER doc
            WHEN n2 > 0 THEN pow(0.4, least(place, 3) - 2) * n2 / lag(n1) OVER doc
            ELSE pow(0.4, least(place, 3) - 1) * greatest(n1, 0.4) / greatest(n_all, 1)
        END AS score
    FROM elsewhere
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (backed_off) AS n_backed_off,
    coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""
