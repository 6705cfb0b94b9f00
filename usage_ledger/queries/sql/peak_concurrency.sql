WITH calls AS (
    SELECT DISTINCT call_id, epoch_us(started_at) AS started, epoch_us(finished_at) AS finished
    FROM api_calls
    WHERE finished_at > started_at
),
loads AS (
    SELECT own.started, count(*) AS load
    FROM calls AS own JOIN calls AS other ON other.started <= own.started AND own.started < other.finished
    GROUP BY own.call_id, own.started
)
SELECT date_trunc('hour', make_timestamp(started)) AS call_hour,
       count(*) AS calls,
       max(load) AS peak_in_flight,
       make_timestamp(first(started ORDER BY load DESC, started)) AS peak_at
FROM loads
GROUP BY 1
