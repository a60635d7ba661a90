SELECT c.*, floor(epoch_us(sent_at) / 1000)::BIGINT AS sent_ms, response_id IS NULL AS timed_out,
    response_id, status, floor(epoch_us(received_at) / 1000)::BIGINT AS answered_ms,
    epoch_us(received_at) - epoch_us(sent_at) AS latency_us
FROM client_calls c LEFT JOIN responses r ON r.request_uid = c.request_uid
    AND epoch_us(received_at) - epoch_us(sent_at) BETWEEN 0 AND 20000000
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at, response_id) = 1
