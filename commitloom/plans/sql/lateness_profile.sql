WITH log AS ({{arrivals}})
SELECT delay_ms, count(seq) AS n_late, count(*) FILTER (request_type = 'COMMIT') AS n_late_commits,
    count(DISTINCT nullif(transaction_id, '')) AS n_transactions,
    count(seq) / (SELECT greatest(count(*), 1) FROM log) AS late_share
FROM unnest([0, 100, 1000, 5000, 20000, 300000, 3600000]::BIGINT[]) delays(delay_ms)
LEFT JOIN log ON lateness_ms > delay_ms GROUP BY delay_ms
