WITH expected AS (
    SELECT DISTINCT transaction_id, entry.account_key
    FROM (SELECT transaction_id, unnest(kvs) AS entry FROM responses WHERE status = 200)
    WHERE entry.account_key IS NOT NULL
),
stored AS (SELECT DISTINCT transaction_id, account_key FROM store_writes),
missing AS (FROM expected EXCEPT FROM stored),
ids AS (SELECT transaction_id AS id FROM responses UNION SELECT transaction_id FROM store_writes),
facts AS (
    SELECT id,
        EXISTS (FROM responses WHERE transaction_id = id AND status = 200) AS acknowledged,
        EXISTS (FROM responses WHERE transaction_id = id AND status = 412) AS rejected,
        (SELECT count(*) FROM expected WHERE transaction_id = id) AS n_expected,
        (SELECT count(*) FROM stored WHERE transaction_id = id) AS n_stored,
        (SELECT count(*) FROM missing WHERE transaction_id = id) AS n_missing
    FROM ids WHERE id <> ''
)
SELECT id AS transaction_id,
    CASE
        WHEN acknowledged AND n_expected > 0 AND n_missing = n_expected THEN 'LOST'
        WHEN acknowledged AND n_missing > 0 THEN 'PARTIAL'
        WHEN NOT acknowledged AND rejected AND n_stored > 0 THEN 'REJECTED_BUT_STORED'
        WHEN NOT acknowledged AND n_stored > 0 THEN 'UNACKNOWLEDGED'
    END AS finding,
    n_expected, n_stored, n_missing
FROM facts WHERE finding IS NOT NULL
