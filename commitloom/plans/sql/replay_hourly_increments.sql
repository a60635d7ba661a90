WITH RECURSIVE log AS ({{request_log}}), {{validation}},
hours AS (
    SELECT floor(ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(DISTINCT seq) AS n_requests,
        count(DISTINCT seq) FILTER (status = 200) AS n_committed,
        count(DISTINCT seq) FILTER (status = 412) AS n_rejected,
        count(DISTINCT account_key) AS keys_written
    FROM log LEFT JOIN verdicts USING (seq) LEFT JOIN accepted USING (seq) GROUP BY hour_ms
)
SELECT *, (
    SELECT count(*) FROM (
        SELECT account_key FROM balances
        UNION
        SELECT account_key FROM accepted WHERE stamp < hour_ms + 3600000
    )) AS store_rows
FROM hours
