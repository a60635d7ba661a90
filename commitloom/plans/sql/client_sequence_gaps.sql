SELECT response_host, response_port,
    lag(uid, 1, -1) OVER (PARTITION BY response_host, response_port ORDER BY uid) + 1
        AS first_missing,
    uid - 1 AS last_missing, last_missing - first_missing + 1 AS n_missing, min(seq) AS next_seq
FROM requests WHERE response_host <> '' AND response_port IS NOT NULL AND uid >= 0
GROUP BY response_host, response_port, uid QUALIFY n_missing > 0
