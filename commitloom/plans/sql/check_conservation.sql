WITH RECURSIVE log AS ({{request_log}}), {{validation}},
closing AS ({{closing_store}}),
totals AS (
    SELECT (SELECT coalesce(sum({{exact_amount}}), 0) FROM balances) AS opening_total,
        (SELECT coalesce(sum({{exact_amount}}), 0) FROM closing) AS closing_total
)
SELECT *, closing_total - opening_total AS drift, abs(drift) <= 0.0001 AS conserved,
    (SELECT count(*) FROM closing) AS n_keys,
    (SELECT count(DISTINCT account_key) FROM accepted) AS n_keys_written,
    (SELECT count(*) FROM verdicts WHERE status = 200) AS n_committed
FROM totals
