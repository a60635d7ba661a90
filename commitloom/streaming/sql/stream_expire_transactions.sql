WITH RECURSIVE log AS ({{on_time_log}}), {{entries}},
steps AS MATERIALIZED (
    SELECT seq, ms, transaction_id, request_type,
        row_number() OVER (PARTITION BY transaction_id ORDER BY ms, seq) AS step
    FROM log
    WHERE transaction_id <> ''
        AND (request_type = 'READ' OR request_type = 'COMMIT' AND read_keys IS NULL)
),
-- Walks each id's requests, noting the transaction that each one opens, joins or closes.
walk(transaction_id, step, seq, closes, opened_ms) AS (
    SELECT DISTINCT transaction_id, 0::BIGINT, NULL::BIGINT, true, NULL::BIGINT FROM steps
    UNION ALL
    SELECT s.transaction_id, s.step, s.seq, s.request_type = 'COMMIT',
        CASE
            WHEN NOT w.closes AND s.ms <= w.opened_ms + 3600000 THEN w.opened_ms
            WHEN s.request_type = 'READ' THEN s.ms
        END
    FROM walk w JOIN steps s ON s.transaction_id = w.transaction_id AND s.step = w.step + 1
),
uses AS (
    SELECT *, count(*) FILTER (closes) OVER (PARTITION BY transaction_id ORDER BY step DESC) AS use
    FROM walk
)
SELECT transaction_id, opened_ms, opened_ms + 3600000 AS deadline_ms,
    count(DISTINCT seq) AS n_reads, count(DISTINCT account_key) AS n_keys
FROM uses LEFT JOIN read_entries USING (seq)
WHERE opened_ms + 3600000 < (SELECT max(ms) FROM log)
GROUP BY transaction_id, use, opened_ms HAVING NOT bool_or(closes)
