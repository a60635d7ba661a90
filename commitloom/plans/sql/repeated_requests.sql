SELECT request_uid, count(*) AS n_rows, count(DISTINCT seq) AS n_sends, min(seq) AS first_seq,
    (floor(epoch_us(max(ts)) / 1000) - floor(epoch_us(min(ts)) / 1000))::BIGINT AS span_ms,
    CASE n_sends WHEN 1 THEN 'REDELIVERED' WHEN n_rows THEN 'RESENT' ELSE 'BOTH' END AS finding,
    count(DISTINCT seq) FILTER (request_type = 'COMMIT') >= 2 AS commit_resent
FROM requests WHERE request_uid <> '' GROUP BY request_uid HAVING n_rows > 1
