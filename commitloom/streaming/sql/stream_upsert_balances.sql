WITH feed AS (
    SELECT *, NULL::BIGINT AS write_id FROM ({{opening_store}})
    UNION
    SELECT account_key, coalesce(amount, 0), stamp, write_id FROM store_writes WHERE stamp > 0
),
applied AS (
    FROM feed QUALIFY coalesce(stamp > max(stamp) OVER (
        PARTITION BY account_key ORDER BY write_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT account_key, arg_max(amount, stamp) AS amount, max(stamp) AS stamp,
    count(write_id) AS n_applied
FROM applied GROUP BY account_key
