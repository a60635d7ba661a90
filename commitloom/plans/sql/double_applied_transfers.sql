SELECT transfer_id, source_key, target_key, count(DISTINCT transaction_id) AS n_applied,
    t.amount * (n_applied - 1) AS excess_amount, min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM transfers t JOIN client_calls USING (transfer_id) JOIN store_writes USING (transaction_id)
WHERE request_type = 'COMMIT' AND transaction_id <> '' AND stamp > 0
GROUP BY transfer_id, source_key, target_key, t.amount HAVING n_applied > 1
