SELECT account_key, coalesce(amount, 0) AS amount, coalesce(write_time_us // 1000, 0) AS stamp
FROM balances
