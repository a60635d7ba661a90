SELECT seq, transaction_id,
    row_number() OVER (PARTITION BY transaction_id ORDER BY turn) AS commit_no,
    ms AS commit_ms,
    (SELECT count(*) FROM gathered g WHERE g.commit_seq = c.seq) AS n_reads,
    (SELECT min(g.ms) FROM gathered g WHERE g.commit_seq = c.seq) AS first_read_ms,
    (SELECT count(*) FROM read_sets r WHERE r.seq = c.seq) AS n_read_keys,
    (SELECT count(*) FROM write_sets w WHERE w.seq = c.seq) AS n_write_keys,
    (SELECT count(*) FROM write_sets w ANTI JOIN read_sets USING (seq, account_key)
        WHERE w.seq = c.seq) AS n_unread_writes
FROM commits c WHERE transaction_id <> ''
