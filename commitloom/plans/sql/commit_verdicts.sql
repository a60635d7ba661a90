WITH RECURSIVE log AS ({{request_log}}), {{validation}}
SELECT * FROM verdicts
