-- The keys that each validated commit touches, and those on which it fails.
touches AS (
    SELECT * FROM (SELECT * FROM read_sets FULL JOIN write_sets USING (seq, account_key))
    JOIN verdicts USING (seq) WHERE reason <> 'NO_READ'
),
conflicts AS (
    SELECT t.seq, t.account_key,
        if(bool_or(w.stamp >= t.read_ms), 'STALE_READ', 'WRITE_CONFLICT') AS conflict_kind,
        count(*) AS n_blockers, arg_min(w.seq, w.stamp) AS blocker_seq,
        arg_min(w.transaction_id, w.stamp) AS blocker_transaction_id, min(w.stamp) AS blocker_ms
    FROM touches t JOIN accepted w
        ON w.account_key = t.account_key AND (w.stamp, w.seq) < (t.commit_ms, t.seq)
    WHERE w.stamp >= t.read_ms OR t.amount IS NOT NULL AND w.stamp = t.commit_ms
    GROUP BY t.seq, t.account_key
)
