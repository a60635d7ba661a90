-- The COMMITs in `log`, and for each READ the next COMMIT of its id.
{{entries}},
commits AS (
    SELECT *, row_number() OVER (ORDER BY ms, seq) AS turn
    FROM log WHERE request_type = 'COMMIT' AND read_keys IS NULL
),
gathered AS (
    SELECT r.seq, r.ms, arg_min(c.seq, c.turn) AS commit_seq
    FROM log r JOIN commits c
        ON c.transaction_id = r.transaction_id AND (c.ms, c.seq) > (r.ms, r.seq)
    WHERE r.request_type = 'READ' AND r.transaction_id <> ''
    GROUP BY r.seq, r.ms
),
read_sets AS (
    SELECT commit_seq AS seq, account_key, min(g.ms) AS read_ms
    FROM gathered g JOIN read_entries e ON e.seq = g.seq GROUP BY commit_seq, account_key
),
write_sets AS (
    SELECT seq, account_key, arg_max(amount, pos) AS amount FROM write_entries GROUP BY ALL
)
