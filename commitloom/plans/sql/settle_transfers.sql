SELECT account_key, {{exact_amount}} AS opening,
    coalesce(-sum(delta) FILTER (side = 'DEBIT'), 0) AS debits,
    coalesce(sum(delta) FILTER (side = 'CREDIT'), 0) AS credits,
    opening - debits + credits AS closing, count(side) AS n_transfers
FROM balances FULL JOIN ({{postings}}) USING (account_key) GROUP BY account_key, opening
