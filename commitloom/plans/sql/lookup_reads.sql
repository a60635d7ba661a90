WITH log AS ({{request_log}}), {{entries}}
SELECT seq, pos, transaction_id, account_key, o.account_key IS NOT NULL AS in_store,
    coalesce(amount, 0) AS amount, stamp
FROM read_entries JOIN log USING (seq) LEFT JOIN ({{opening_store}}) o USING (account_key)
