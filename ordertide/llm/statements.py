"""Reference DuckDB SQL for the exact corpus queries, used by the tests to verify results."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 4], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

REPEATED_PASSAGES = r"""
WITH
texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM passages),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM starts
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY ALL
"""

HAMMING_NEIGHBOURS = """
WITH
signs AS (
    SELECT vec_id, list_transform(embedding, lambda x: if(x > 0, 1.0, -1.0)::DOUBLE) AS signs
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
        AND list_bool_or(list_transform(embedding, lambda x: x != 0))
),
pairs AS (
    SELECT
        asking.vec_id AS query_id,
        stored.vec_id,
        ((len(asking.signs) - list_dot_product(asking.signs, stored.signs)) / 2)::INT AS distance
    FROM signs asking JOIN signs stored ON asking.vec_id != stored.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
    vec_id,
    distance
FROM pairs
QUALIFY rank <= 10
"""
