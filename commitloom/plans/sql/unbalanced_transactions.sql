SELECT transaction_id, sum(change) AS net_change, count(*) AS n_versions, min(stamp) AS first_stamp
FROM ({{store_changes}})
WHERE transaction_id <> '' GROUP BY transaction_id HAVING abs(net_change) > 0.0001
