WITH RECURSIVE log AS ({{on_time_log}}), {{validation}}
SELECT * FROM ({{response_entries}})
UNION ALL
SELECT * FROM (
    WITH log AS ({{late_commits}}), {{entries}}
    SELECT seq, coalesce(pos, 0), request_uid, response_host, response_port, 412,
        account_key, amount
    FROM log LEFT JOIN write_entries USING (seq) WHERE request_uid <> ''
)
