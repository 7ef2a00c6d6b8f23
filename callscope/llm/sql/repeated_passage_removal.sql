WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_id, doc_id, unnest(words || [NULL]) AS word, unnest(range(len(words) + 1)) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(word) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeated AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM repeated
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
