WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row_no, is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ')
            FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT found.row_no, item.id::VARCHAR AS item_id,
        unnest(range(found.start, found.start + found.width)) AS word_no
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
), counted AS (
    SELECT row_no, count(DISTINCT word_no) AS n, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN counted USING (row_no)
WHERE NOT is_item
