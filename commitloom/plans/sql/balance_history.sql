SELECT account_key, stamp, row_number() OVER by_stamp AS version_no, amount,
    lead(stamp) OVER by_stamp AS next_stamp, lag(amount) OVER by_stamp AS previous_amount,
    transaction_id
FROM ({{store_versions}}) WINDOW by_stamp AS (PARTITION BY account_key ORDER BY stamp)
