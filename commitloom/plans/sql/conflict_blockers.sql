WITH RECURSIVE log AS ({{request_log}}), {{validation}}, {{conflicts}}
SELECT * FROM conflicts
