WITH applications AS (
    SELECT DISTINCT transfer_id, transaction_id
    FROM client_calls JOIN store_writes USING (transaction_id)
    WHERE request_type = 'COMMIT' AND transaction_id <> '' AND stamp > 0
),
moved AS (
    SELECT account_key, sum(delta) AS net
    FROM ({{postings}}) JOIN applications USING (transfer_id) GROUP BY account_key
),
final AS (SELECT account_key, arg_max(money, stamp) AS held FROM ({{store_versions}}) GROUP BY ALL)
SELECT account_key, {{exact_amount}} + coalesce(net, 0) AS expected, coalesce(held, 0) AS stored,
    stored - expected AS difference
FROM final FULL JOIN moved USING (account_key) LEFT JOIN balances USING (account_key)
WHERE abs(difference) > 0.0001
