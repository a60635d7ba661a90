WITH RECURSIVE log AS ({{request_log}}), {{entries}},
named AS (
    SELECT seq, transaction_id, account_key
    FROM (FROM read_entries UNION ALL BY NAME FROM write_entries)
    JOIN log USING (seq)
),
links AS MATERIALIZED (
    SELECT a.account_key AS source, b.account_key AS target FROM named a JOIN named b USING (seq)
    UNION
    SELECT a.account_key, b.account_key FROM named a JOIN named b USING (transaction_id)
    WHERE transaction_id <> ''
        AND transaction_id IN (SELECT transaction_id FROM log WHERE request_type = 'COMMIT')
),
labels(account_key, group_key) USING KEY (account_key) AS (
    SELECT DISTINCT account_key, account_key FROM named
    UNION ALL
    SELECT target, min(offer.group_key)
    FROM labels offer JOIN links ON source = offer.account_key
    JOIN recurring.labels known ON known.account_key = target
    WHERE offer.group_key < known.group_key GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size FROM labels
