SELECT r.seq, r.pos, r.account_key, r.ms AS read_ms, coalesce(w.amount, o.amount, 0) AS amount,
    coalesce(w.stamp, o.stamp) AS stamp, w.seq AS writer_seq
FROM read_entries r
ASOF LEFT JOIN accepted w ON w.account_key = r.account_key AND w.stamp < r.ms
LEFT JOIN ({{opening_store}}) o ON o.account_key = r.account_key
