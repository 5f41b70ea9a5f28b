WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM comparable a JOIN comparable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reachable GROUP BY vec_id
