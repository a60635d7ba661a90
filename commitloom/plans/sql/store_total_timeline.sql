WITH versions AS ({{store_changes}}),
minutes AS (
    SELECT floor(stamp / 60000)::BIGINT * 60000 AS minute_ms, count(*) AS n_versions,
        sum(change) AS net_change
    FROM versions GROUP BY minute_ms HAVING count(write_id) > 0
)
SELECT *, (
    SELECT sum(newest) FROM (
        SELECT first(money ORDER BY stamp DESC) AS newest
        FROM versions WHERE stamp < minute_ms + 60000 GROUP BY account_key
    )) AS store_total
FROM minutes
