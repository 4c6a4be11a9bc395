-- The words of each document that lie in no 50-word window of an earlier one.
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
    QUALIFY place + 49 <= size
), repeated AS (
    SELECT doc_id, place AS start FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS gone FROM repeated
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
