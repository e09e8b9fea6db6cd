-- A word goes if a window of 50 words covers it that a document with a smaller id holds too.
WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN sha256(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), first_holders AS (
    SELECT passage, min(doc_id) AS first_holder FROM windows GROUP BY passage
), judged AS (
    SELECT doc_id, place, word, coalesce(bool_or(first_holder < doc_id) OVER behind, false) AS is_removed
    FROM windows LEFT JOIN first_holders USING (passage)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
