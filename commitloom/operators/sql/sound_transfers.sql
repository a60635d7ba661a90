SELECT *, {{exact_amount}} AS money
FROM transfers WHERE source_key <> target_key AND isfinite(amount) AND abs(amount) <= 1e15
