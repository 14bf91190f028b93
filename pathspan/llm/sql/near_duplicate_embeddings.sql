WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS here, b.vec_id AS there
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS node FROM embeddings
    UNION SELECT vec_id, there FROM reached JOIN links ON here = node
)
SELECT vec_id, (SELECT count(*) FROM links WHERE here = vec_id) AS n_links,
       min(node) AS component_id, min(node) = vec_id AS kept
FROM reached
GROUP BY vec_id
