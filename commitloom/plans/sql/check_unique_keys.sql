WITH records AS (
    SELECT *, NULL::BIGINT AS write_id FROM ({{opening_store}})
    UNION
    SELECT account_key, coalesce(amount, 0), stamp, write_id FROM store_writes
)
SELECT account_key, stamp, count(*) AS n_records, count(DISTINCT amount) AS n_amounts,
    min(write_id) AS first_write_id, if(n_amounts > 1, 'CONFLICT', 'REPLAY') AS finding,
    stamp = max(stamp) OVER (PARTITION BY account_key) AS is_current
FROM records GROUP BY account_key, stamp QUALIFY n_records > 1
