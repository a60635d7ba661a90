SELECT transfer_id, side, account_key, row_number() OVER ledger AS entry_no, delta,
    {{exact_amount}} + sum(delta) OVER ledger AS balance
FROM ({{postings}}) LEFT JOIN balances USING (account_key)
WINDOW ledger AS (PARTITION BY account_key ORDER BY requested_at, transfer_id)
