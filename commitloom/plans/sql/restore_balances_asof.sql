SELECT account_key, arg_max(amount, v.stamp) FILTER (v.stamp < 1741564800000) AS amount,
    max(v.stamp) FILTER (v.stamp < 1741564800000) AS stamp,
    count(*) FILTER (v.stamp >= 1741564800000) AS n_undone
FROM ({{store_versions}}) v GROUP BY account_key HAVING min(v.stamp) < 1741564800000
