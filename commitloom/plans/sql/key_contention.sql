WITH RECURSIVE log AS ({{request_log}}), {{validation}}, {{conflicts}},
keys AS (
    SELECT account_key, count(*) AS n_commits, count(*) FILTER (status = 412) AS n_rejected,
        count(n_blockers) AS n_caused
    FROM touches LEFT JOIN conflicts USING (seq, account_key) GROUP BY account_key
)
SELECT account_key,
    (row_number() OVER (ORDER BY n_caused DESC, n_commits DESC, account_key))::INT AS place,
    n_commits, n_rejected, n_caused, n_caused / n_commits AS caused_share
FROM keys WHERE n_caused > 0 QUALIFY place <= 100
