WITH versions AS (
    SELECT *, stamp < max(stamp) OVER () - 3600000 AS is_old FROM ({{store_versions}})
)
SELECT account_key, stamp, amount, false AS is_base, 0 AS n_dropped FROM versions WHERE NOT is_old
UNION ALL
SELECT account_key, max(stamp), arg_max(amount, stamp), true, count(*) - 1
FROM versions WHERE is_old GROUP BY account_key
