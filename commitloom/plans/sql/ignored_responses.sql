WITH calls AS ({{answered_calls}}),
first_calls AS (FROM calls QUALIFY call_id = min(call_id) OVER (PARTITION BY request_uid))
SELECT DISTINCT r.response_id, r.request_uid, r.status, c.call_id,
    CASE
        WHEN c.call_id IS NULL THEN 'NO_CALL'
        WHEN received_at < c.sent_at THEN 'BEFORE_CALL'
        WHEN epoch_us(received_at) - epoch_us(c.sent_at) > 20000000 THEN 'AFTER_TIMEOUT'
        WHEN r.status <> c.status THEN 'CONTRADICTS'
        ELSE 'DUPLICATE'
    END AS reason
FROM responses r ANTI JOIN calls USING (response_id)
LEFT JOIN first_calls c ON c.request_uid = r.request_uid
