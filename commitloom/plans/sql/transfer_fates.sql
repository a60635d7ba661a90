WITH calls AS ({{answered_calls}}),
orders AS (
    SELECT transfer_id, count(call_id) AS n_calls,
        count(*) FILTER (request_type = 'COMMIT' AND status = 200) AS n_confirmed,
        count(DISTINCT transaction_id) FILTER (
            request_type = 'COMMIT' AND transaction_id <> ''
            AND transaction_id IN (SELECT transaction_id FROM store_writes WHERE stamp > 0)
        ) AS n_applied
    FROM transfers LEFT JOIN calls USING (transfer_id) GROUP BY transfer_id
)
SELECT transfer_id,
    CASE
        WHEN n_applied > 1 THEN 'DOUBLED'
        WHEN n_applied = 1 AND n_confirmed > 0 THEN 'SETTLED'
        WHEN n_applied = 1 THEN 'UNCONFIRMED'
        WHEN n_confirmed > 0 THEN 'LOST'
        WHEN n_calls > 0 THEN 'GIVEN_UP'
        WHEN transfer_id IN (SELECT transfer_id FROM ({{sound_transfers}})) THEN 'NEVER_RUN'
        ELSE 'SKIPPED'
    END AS fate,
    n_calls, n_confirmed, n_applied
FROM orders
