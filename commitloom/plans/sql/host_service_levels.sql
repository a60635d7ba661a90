SELECT coalesce(response_host, '') AS response_host,
    floor(sent_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS n_calls,
    count(DISTINCT response_port) AS n_ports, count(*) FILTER (timed_out) AS n_timeouts,
    count(*) FILTER (request_type = 'COMMIT' AND status = 200) AS n_committed,
    count(*) FILTER (request_type = 'COMMIT' AND status = 412) AS n_rejected,
    avg(latency_us) AS avg_latency_us, max(latency_us) AS max_latency_us
FROM ({{answered_calls}}) GROUP BY 1, 2
