SELECT *, {{exact_amount}} AS money
FROM (
    SELECT *, NULL::BIGINT AS write_id, NULL::VARCHAR AS transaction_id FROM ({{opening_store}})
    UNION ALL
    SELECT account_key, coalesce(amount, 0), stamp, write_id, transaction_id
    FROM store_writes WHERE stamp > 0
) QUALIFY row_number() OVER (PARTITION BY account_key, stamp ORDER BY write_id NULLS FIRST) = 1
