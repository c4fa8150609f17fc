"""DuckDB reference queries for benchmark contamination and near-duplicates. Not built to scale."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id, unnest(generate_series(1, len(words) - size + 1)) AS first_word,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + size)) AS word
    FROM phrases JOIN windows USING (phrase)
), hits AS (
    SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a
    JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes of_a ON of_a.doc_id = a.doc_id
    JOIN sizes of_b ON of_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, of_a.size, of_b.size
    HAVING 100 * count(*) >= 80 * (of_a.size + of_b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
