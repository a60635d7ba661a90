WITH RECURSIVE log AS ({{request_log}}), {{validation}}
SELECT *, stamp * 1000 AS write_time_us FROM accepted
