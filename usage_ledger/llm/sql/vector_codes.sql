WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY vec_id, embedding) - 1 AS row_no, vec_id, label, embedding
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
numbers AS MATERIALIZED (
    SELECT row_no, place * 8 // len(embedding) AS part, place,
        CAST(floor(4096 * CAST(embedding[place + 1] AS DOUBLE)) AS BIGINT) AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM vectors)
),
books (rounds, part, entry, place, y) AS (
    SELECT 0, part, row_no, place, x FROM numbers WHERE row_no < 16
    UNION ALL
    SELECT rounds + 1, part, entry, place,
        coalesce(CAST(floor(sum(x) FILTER (is_nearest) / count(*) FILTER (is_nearest)) AS BIGINT), y)
    FROM (
        SELECT *, rank() OVER (PARTITION BY row_no, part ORDER BY distance, entry) = 1 AS is_nearest
        FROM (
            SELECT *, sum((x - y) * (x - y)) OVER (PARTITION BY row_no, part, entry) AS distance
            FROM books JOIN numbers USING (part, place)
            WHERE rounds < 6
        )
    )
    GROUP BY rounds, part, entry, place, y
),
nearest AS (
    SELECT row_no, part, entry, sum((x - y) * (x - y)) AS distance
    FROM books JOIN numbers USING (part, place)
    WHERE rounds = 6
    GROUP BY row_no, part, entry
    QUALIFY row_number() OVER (PARTITION BY row_no, part ORDER BY distance, entry) = 1
),
coded AS (
    SELECT row_no, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, CAST(sum(distance) AS BIGINT) AS error
    FROM nearest
    GROUP BY row_no
)
SELECT vec_id, code, error, CAST(sum(error) OVER (PARTITION BY label) AS BIGINT) AS label_error,
    (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM books WHERE rounds = 6) AS codebooks_sha256
FROM coded JOIN vectors USING (row_no)
