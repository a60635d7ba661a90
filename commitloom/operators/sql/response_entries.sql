SELECT l.seq, coalesce(e.pos, 0) AS pos, request_uid, response_host, response_port,
    coalesce(v.status, 0) AS status, e.account_key, e.amount
FROM log l
LEFT JOIN verdicts v ON v.seq = l.seq
LEFT JOIN (
    SELECT seq, pos, account_key, amount FROM ({{amounts_seen}})
    UNION ALL
    SELECT seq, pos, account_key, amount FROM write_entries
) e ON e.seq = l.seq
WHERE request_uid <> '' AND (v.seq IS NOT NULL OR request_type = 'READ' AND read_keys IS NOT NULL)
