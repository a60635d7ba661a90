SELECT call_id, request_uid, request_type, timed_out, response_id, status, latency_us
FROM ({{answered_calls}})
