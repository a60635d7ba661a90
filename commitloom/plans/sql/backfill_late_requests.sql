WITH before AS (WITH RECURSIVE log AS ({{on_time_log}}), {{validation}} {{closing_store}}),
after AS (WITH RECURSIVE log AS ({{request_log}}), {{validation}} {{closing_store}})
SELECT account_key,
    CASE WHEN b.stamp IS NULL THEN 'INSERT' WHEN a.stamp IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS correction,
    b.amount AS old_amount, b.stamp AS old_stamp, a.amount AS new_amount, a.stamp AS new_stamp
FROM before b FULL JOIN after a USING (account_key)
WHERE a.amount IS DISTINCT FROM b.amount OR a.stamp IS DISTINCT FROM b.stamp
