WITH log AS ({{on_time_log}}), {{gathering}}
SELECT * EXCLUDE (commit_no, n_unread_writes) FROM ({{transaction_sizes}})
