WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS HUGEINT)) AS numbers
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.numbers, v.numbers), lambda pair: pair[1] * pair[2])), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, CAST(score AS BIGINT) AS score
FROM scored
QUALIFY rank <= 5
