WITH log AS ({{request_log}}), {{entries}},
resolved AS (
    SELECT seq, pos, account_key, coalesce(amount, 0) AS amount,
        coalesce(stamp, (-9223372036854775808)::BIGINT) AS stamp
    FROM read_entries LEFT JOIN ({{opening_store}}) USING (account_key)
    UNION ALL
    SELECT seq, pos, account_key, amount, 0 FROM write_entries
)
SELECT seq, coalesce(pos, 0) AS pos, transaction_id, request_type, account_key, amount, stamp
FROM requests LEFT JOIN resolved USING (seq) WHERE read_keys IS NULL OR request_type = 'READ'
