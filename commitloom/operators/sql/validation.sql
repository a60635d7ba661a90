-- The verdicts and accepted writes of `log`.
{{gathering}},
{{first_committer_wins}},
verdicts AS MATERIALIZED (
    SELECT seq, transaction_id, ms AS commit_ms, if(reason = 'OK', 200, 412) AS status, reason
    FROM commits JOIN reasons USING (seq)
),
accepted AS (
    SELECT seq, account_key, transaction_id, amount, commit_ms AS stamp
    FROM write_sets JOIN verdicts USING (seq) WHERE status = 200
)
