WITH streamed AS (
    WITH RECURSIVE log AS ({{on_time_log}}), {{validation}}
    SELECT seq, status, reason FROM verdicts
    UNION ALL
    SELECT seq, 412, 'LATE' FROM ({{late_commits}})
),
replayed AS (
    WITH RECURSIVE log AS ({{arrivals}}), {{validation}}
    SELECT *, seq IN (
        SELECT commit_seq FROM gathered JOIN log USING (seq) JOIN read_entries USING (seq)
        WHERE lateness_ms > 20000) AS has_late_read
    FROM verdicts
)
SELECT seq, transaction_id,
    CASE
        WHEN s.reason = 'LATE' THEN 'LATE_COMMIT'
        WHEN has_late_read THEN 'MISSING_READ'
        WHEN s.status <> r.status THEN 'KNOCK_ON'
    END AS finding,
    s.status AS stream_status, s.reason AS stream_reason,
    r.status AS replay_status, r.reason AS replay_reason
FROM streamed s JOIN replayed r USING (seq) WHERE finding IS NOT NULL
