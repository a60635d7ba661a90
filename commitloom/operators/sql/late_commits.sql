SELECT * FROM ({{arrivals}})
WHERE lateness_ms > 20000 AND request_type = 'COMMIT' AND read_keys IS NULL
