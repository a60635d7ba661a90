"""SQL expressions for account versions, stamped with their commit time in epoch milliseconds."""

HAS_VALID_STAMP = "(stamp > 0)"

# Stored nulls are read as 0. The balance table stores write times in microseconds.
STORED_AMOUNT = "coalesce(amount, 0)"
STORED_STAMP = "coalesce(write_time_us div 1000, 0)"
WRITE_TIME_US = "try_multiply(stamp, 1000)"

# Merge an account's rows by taking the latest stamp, breaking ties by the earliest step.
LAST_WRITE_WINS_AGGS = (
    "max_by(amount, struct(stamp, ~step)) AS amount",
    "max(stamp) AS stamp",
    "sum(n_writes) AS n_writes",
)
