WITH log AS ({{request_log}}), {{gathering}}
{{transaction_sizes}}
