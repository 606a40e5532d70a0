"""Brute-force DuckDB reference SQL for two corpus reports. Compares every word window and assumes unique doc ids."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM places
), repeats AS (
    SELECT *, place + 20 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (FROM repeats QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
