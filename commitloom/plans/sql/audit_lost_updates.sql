WITH history AS (
    SELECT *, coalesce(lag(amount) OVER by_stamp, 0) AS replaced_amount,
        lag(stamp) OVER by_stamp AS replaced_stamp, lag(transaction_id) OVER by_stamp AS replaced_by
    FROM ({{store_versions}}) WINDOW by_stamp AS (PARTITION BY account_key ORDER BY stamp)
),
reads AS (
    SELECT transaction_id, entry.account_key,
        first(coalesce(entry.amount, 0) ORDER BY response_id, pos) AS read_amount
    FROM (SELECT *, generate_subscripts(kvs, 1) AS pos, unnest(kvs) AS entry FROM responses)
    WHERE status = 0 AND transaction_id <> '' GROUP BY ALL
)
SELECT account_key, stamp, transaction_id, read_amount, replaced_amount, replaced_stamp, replaced_by
FROM history JOIN reads USING (transaction_id, account_key)
WHERE isfinite(read_amount) AND isfinite(replaced_amount)
    AND abs(read_amount - replaced_amount) > 0.0001
