SELECT call_id, request_uid, timed_out, response_id, status, latency_us FROM ({{answered_calls}})
