WITH RECURSIVE log AS ({{on_time_log}}), {{validation}}
SELECT * FROM verdicts
UNION ALL
SELECT seq, transaction_id, ms, 412, 'LATE' FROM ({{late_commits}})
