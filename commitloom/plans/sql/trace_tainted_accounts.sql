WITH RECURSIVE writes AS MATERIALIZED (
    SELECT DISTINCT account_key, stamp, nullif(transaction_id, '') AS id
    FROM store_writes WHERE stamp > 0
),
taints(account_key, ms) AS (
    SELECT account_key, stamp FROM writes WHERE id IS NULL
    UNION
    SELECT other.account_key, other.stamp
    FROM taints t JOIN writes w ON w.account_key = t.account_key AND w.stamp > t.ms
    JOIN writes other ON other.id = w.id AND other.stamp = w.stamp
)
SELECT account_key, tainted_ms, bool_or(id IS NULL AND stamp = tainted_ms) AS by_hand,
    count(id) FILTER (stamp > tainted_ms) AS n_later_commits
FROM (SELECT account_key, min(ms) AS tainted_ms FROM taints GROUP BY ALL)
JOIN writes USING (account_key) GROUP BY account_key, tainted_ms
