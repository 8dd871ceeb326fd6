"""Straightforward DuckDB reference implementations of the exact corpus queries."""

SHARD_ASSIGNMENTS_WITHOUT_CHECKSUM = """
WITH RECURSIVE jumps(doc_id, state, shard) AS (
    SELECT doc_id, ((doc_id::HUGEINT + (1::HUGEINT << 64)) % (1::HUGEINT << 64)), 0::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, next, floor((shard + 1) * (2147483648::DOUBLE / ((next >> 33) + 1)::DOUBLE))::BIGINT
    FROM (SELECT *, (state * 2862933555777941757 + 1) % (1::HUGEINT << 64) AS next FROM jumps WHERE shard < 41)
),
placed AS (
    SELECT doc_id, max(shard) FILTER (shard < 40)::INT AS shard, max(shard) FILTER (shard < 41)::INT AS grown_shard
    FROM jumps GROUP BY doc_id
)
SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size, 'key' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, grown_shard
FROM documents JOIN placed USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
            AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
