-- Groups of vectors with one label and a cosine of 0.93 or more, from all pairs.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, len(embedding) AS length, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
        AND len(list_filter(embedding, lambda value: value <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b USING (label, length)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(root) AS component_id, vec_id = min(root) AS kept
FROM reached GROUP BY vec_id
