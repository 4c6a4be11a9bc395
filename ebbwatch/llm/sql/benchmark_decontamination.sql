-- The words of each document that lie in a 10-word window of a benchmark item.
WITH split AS (
    SELECT doc_id, regexp_extract_all({{folded_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({{folded_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item_id, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start)
), document_windows AS (
    SELECT doc_id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM split, (SELECT DISTINCT width FROM items),
        unnest(range(1, len(words) - width + 2)) AS starts(start)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM document_windows JOIN item_windows USING (phrase),
        unnest(range(start, start + width)) AS places(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
