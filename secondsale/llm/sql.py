"""Brute-force DuckDB reference queries that reproduce the exact results of the corpus jobs."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id, len(w) AS n, unnest(list_zip(w, w[2:])) AS shingle FROM words)
    WHERE n = 1 OR shingle[2] IS NOT NULL
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

EXACT_TOP_K = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH lines AS MATERIALIZED (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT bare, true AS goes FROM lines WHERE bare != '' GROUP BY bare HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE goes IS NULL), '') AS kept,
        count(goes) AS n_removed
    FROM lines LEFT JOIN boilerplate USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, kept AS text, lang, source, length(kept) AS n_chars, coalesce(n_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
