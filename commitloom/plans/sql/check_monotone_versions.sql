WITH met AS (
    SELECT write_id, account_key, w.stamp,
        greatest(o.stamp, max(w.stamp) FILTER (w.stamp > 0) OVER (
            PARTITION BY account_key ORDER BY write_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS stored_stamp
    FROM (SELECT DISTINCT * FROM store_writes) w
    LEFT JOIN ({{opening_store}}) o USING (account_key)
)
SELECT *,
    CASE
        WHEN stamp <= 0 THEN 'NOT_POSITIVE' WHEN stamp = stored_stamp THEN 'SAME_STAMP' ELSE 'OLDER'
    END AS violation
FROM met WHERE stamp <= 0 OR stamp <= stored_stamp
