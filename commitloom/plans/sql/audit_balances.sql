SELECT coalesce(sum({{exact_amount}}), 0) AS total_amount, count(*) AS n_rows,
    count(*) - count(amount) AS n_null,
    count(*) FILTER (isnan(amount) OR abs(amount) > 1e15) AS n_unusable
FROM balances
