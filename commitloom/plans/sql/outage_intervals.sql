WITH calls AS (SELECT *, floor(sent_ms / 5000)::BIGINT * 5000 AS slot_ms FROM ({{answered_calls}})),
slots AS (
    SELECT slot_ms, avg(timed_out::INT) > 0.5 AS down,
        max(if(down, NULL, slot_ms)) OVER (ORDER BY slot_ms) AS last_up_ms
    FROM calls GROUP BY slot_ms
)
SELECT min(slot_ms) AS start_ms, max(slot_ms) + 5000 AS end_ms, count(*) AS n_calls,
    count(*) FILTER (timed_out) AS n_timeouts,
    count(DISTINCT response_host) FILTER (timed_out) AS n_hosts
FROM calls JOIN slots USING (slot_ms) WHERE down GROUP BY last_up_ms
