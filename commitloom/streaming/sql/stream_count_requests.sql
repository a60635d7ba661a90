SELECT count(*) AS n_requests, count(*) FILTER (request_type = 'READ') AS n_reads,
    count(*) FILTER (request_type = 'COMMIT') AS n_commits,
    n_requests - n_reads - n_commits AS n_other
FROM requests
