if(isfinite(amount) AND abs(amount) <= 1e15, amount, 0)::VARCHAR::DECIMAL(38, 6)
