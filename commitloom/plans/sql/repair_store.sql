WITH booked AS (
    SELECT transfer_id FROM ({{answered_calls}}) WHERE request_type = 'COMMIT' AND status = 200
    UNION
    SELECT transfer_id FROM client_calls JOIN store_writes USING (transaction_id)
    WHERE request_type = 'COMMIT' AND transaction_id <> '' AND stamp > 0
), due AS (
    SELECT account_key, sum(delta) AS due FROM (
        SELECT account_key, delta FROM ({{postings}}) JOIN booked USING (transfer_id)
        UNION ALL SELECT account_key, {{exact_amount}} FROM balances
    ) GROUP BY account_key
), faulty AS (
    SELECT * FROM ({{store_versions}}) QUALIFY stamp = max(stamp) OVER (PARTITION BY account_key)
)
SELECT account_key, {{exact_amount}} AS old_amount, stamp AS old_stamp,
    coalesce(due, 0) AS new_amount, greatest(stamp, 0) + 1 AS new_stamp,
    new_amount - old_amount AS correction
FROM faulty FULL JOIN due USING (account_key) WHERE correction <> 0
