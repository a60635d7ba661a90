SELECT account_key, amount, stamp, write_id,
    CASE
        WHEN write_id IS NULL THEN 'KEPT'
        WHEN account_key IN (SELECT account_key FROM balances) THEN 'UPDATED'
        ELSE 'INSERTED'
    END AS outcome
FROM ({{store_versions}}) QUALIFY stamp = max(stamp) OVER (PARTITION BY account_key)
