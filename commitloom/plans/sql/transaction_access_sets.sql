SELECT transaction_id, entry.account_key,
    count(DISTINCT seq) FILTER (request_type = 'READ') AS n_reads,
    count(DISTINCT seq) FILTER (request_type = 'COMMIT') AS n_writes,
    min(coalesce(entry.stamp, 0)) FILTER (request_type = 'READ') AS min_stamp,
    max(coalesce(entry.stamp, 0)) FILTER (request_type = 'READ') AS max_stamp,
    coalesce(min_stamp <> max_stamp, false) AS version_changed
FROM (SELECT *, unnest(kvs) AS entry FROM resolved_requests)
WHERE request_type IN ('READ', 'COMMIT') AND entry.account_key IS NOT NULL
GROUP BY transaction_id, entry.account_key
