SELECT transfer_id, requested_at, 'DEBIT' AS side, source_key AS account_key, -money AS delta
FROM ({{sound_transfers}})
UNION ALL
SELECT transfer_id, requested_at, 'CREDIT', target_key, money FROM ({{sound_transfers}})
