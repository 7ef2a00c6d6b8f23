WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_id, length ORDER BY place ROWS BETWEEN CURRENT ROW AND length - 1 FOLLOWING) AS passage
    FROM (SELECT row_id, is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts), lengths
    QUALIFY place + length <= size
), hits AS (
    SELECT document.row_id, item.id::VARCHAR AS item, unnest(range(document.place, document.place + document.length)) AS place
    FROM windows document JOIN windows item USING (passage)
    WHERE NOT document.is_item AND item.is_item AND item.length = least(item.size, 10)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM (SELECT row_id, id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (row_id)
GROUP BY row_id, id, n_words
