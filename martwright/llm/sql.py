"""DuckDB reference SQL that the tests use to compute expected results for some corpus queries."""

EXACT_DUPLICATES = """
WITH hashed AS (
    SELECT DISTINCT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents WHERE doc_id IS NOT NULL
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, text_sha256
FROM hashed WINDOW equal AS (PARTITION BY text_sha256)
"""

USABLE_EMBEDDINGS = """
SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

NEAREST_NEIGHBOURS = f"""
WITH pointing AS (FROM ({USABLE_EMBEDDINGS}) WHERE len([x FOR x IN vector IF x <> 0]) > 0),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_dot_product(asked.vector, other.vector) AS score
    FROM pointing asked, pointing other
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id <> other.vec_id)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

HARD_NEGATIVES = f"""
WITH whole AS (
    SELECT vec_id, label, [floor(256 * x) FOR x IN vector] AS vector
    FROM ({USABLE_EMBEDDINGS}) WHERE label IS NOT NULL),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM whole anchor, whole other WHERE anchor.vec_id % 50 = 0 AND anchor.vec_id <> other.vec_id),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT
        AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""
