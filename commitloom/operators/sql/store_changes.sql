SELECT *, money - coalesce(lag(money) OVER (PARTITION BY account_key ORDER BY stamp), 0) AS change
FROM ({{store_versions}})
