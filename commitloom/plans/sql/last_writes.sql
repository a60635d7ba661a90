WITH RECURSIVE {{versioned_validation}}
SELECT account_key, max(commit_ms) AS last_write_ms, arg_max(seq, commit_ms) AS seq,
    arg_max(transaction_id, commit_ms) AS transaction_id, count(*) AS n_writes
FROM accepted GROUP BY account_key
