WITH log AS ({{request_log}}), {{entries}}
SELECT seq, pos, r.account_key, ms AS read_ms, coalesce(amount, 0) AS amount, stamp
FROM read_entries r
ASOF LEFT JOIN ({{store_versions}}) v ON v.account_key = r.account_key AND v.stamp < r.ms
