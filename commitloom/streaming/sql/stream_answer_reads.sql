WITH log AS ({{request_log}}), {{entries}}
SELECT seq, coalesce(pos, 0) AS pos,
    coalesce(response_host, '') || ':' || coalesce(response_port, 0) AS destination, request_uid,
    0 AS status, account_key, if(pos IS NULL, NULL, coalesce(amount, 0)) AS amount
FROM log LEFT JOIN read_entries USING (seq) LEFT JOIN balances USING (account_key)
WHERE request_type = 'READ' AND read_keys IS NOT NULL AND request_uid <> ''
