WITH log AS ({{request_log}}), {{gathering}}
SELECT transaction_id, count(DISTINCT seq) AS n_reads, count(DISTINCT account_key) AS n_keys,
    min(log.ms) AS first_read_ms, max(log.ms) AS last_read_ms,
    min(log.ms) + 3600000 < (SELECT max(ms) FROM log) AS expired
FROM log ANTI JOIN gathered USING (seq) LEFT JOIN read_entries USING (seq)
WHERE request_type = 'READ' AND transaction_id <> ''
GROUP BY transaction_id
