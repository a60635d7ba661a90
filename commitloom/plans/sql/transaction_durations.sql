WITH RECURSIVE log AS ({{request_log}}), {{validation}},
durations AS (
    SELECT status, commit_ms - min(read_ms) AS ms
    FROM verdicts JOIN read_sets USING (seq) GROUP BY seq, status, commit_ms
)
SELECT list_max([0] || [1::BIGINT << n FOR n IN range(62) IF 1::BIGINT << n <= ms]) AS bucket_ms,
    count(*) AS n_commits, count(*) FILTER (status = 412) AS n_rejected,
    n_rejected / n_commits AS rejected_share, avg(ms) AS avg_duration_ms, max(ms) AS max_duration_ms
FROM durations GROUP BY 1
