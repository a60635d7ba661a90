WITH log AS ({{request_log}}),
opened AS (
    SELECT transaction_id AS id, min(ms) AS opened_ms,
        floor(min(ms) / 60000)::BIGINT * 60000 AS minute_ms
    FROM log WHERE request_type = 'READ' AND transaction_id <> '' GROUP BY id
),
spans AS (
    SELECT opened_ms, least(opened_ms + 3600000, (
        SELECT min(ms) FROM log
        WHERE transaction_id = id AND request_type = 'COMMIT' AND read_keys IS NULL
            AND ms >= opened_ms)) AS closed_ms
    FROM opened
),
-- The number of open transactions can peak only where one opens or the minute begins.
instants AS (
    SELECT DISTINCT minute_ms, unnest([minute_ms, opened_ms, minute_ms + 59999]) AS ms FROM opened
),
counts AS (
    SELECT minute_ms, ms, count(opened_ms) AS n_open
    FROM instants LEFT JOIN spans ON opened_ms <= ms AND ms < closed_ms GROUP BY ALL
)
SELECT minute_ms, (SELECT count(*) FROM opened o WHERE o.minute_ms = c.minute_ms) AS n_opened,
    max(n_open) AS peak_open, arg_max(n_open, ms) AS open_at_end
FROM counts c GROUP BY minute_ms
