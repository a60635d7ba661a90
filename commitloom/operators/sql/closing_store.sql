SELECT account_key, first(amount ORDER BY stamp DESC, written) AS amount, max(stamp) AS stamp,
    count(*) FILTER (written) AS n_writes
FROM (
    SELECT *, false AS written FROM ({{opening_store}})
    UNION ALL
    SELECT account_key, amount, stamp, true FROM accepted
) GROUP BY account_key
