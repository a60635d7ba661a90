"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
QUARTER_HOUR_MS = 15 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Client response timeout, and how long the service retains an open transaction.
CALL_TIMEOUT_MS = 20 * SECOND_MS
CLEANUP_INTERVAL_MS = 3_600 * SECOND_MS

# Load metrics use a 30-second window that slides every 5 seconds.
REPORT_WINDOW_MS = 30 * SECOND_MS
REPORT_INTERVAL_MS = 5 * SECOND_MS

UTC_PARTITION_COLUMNS = ("date", "hour")


def floor_to(ts_ms: str, interval_ms: int) -> str:
    """Round a timestamp down to an epoch-aligned interval. Also handles pre-1970 timestamps."""
    return f"({ts_ms} - pmod({ts_ms}, {interval_ms}))"


def utc_partition_exprs(ts_ms: str) -> list[str]:
    """Build expressions for the ``date`` and ``hour`` columns used to partition logs."""
    return [f"{expr} AS {name}" for name, expr in _date_and_hour_exprs(ts_ms)]


def in_utc_partition(ts_ms: str) -> str:
    """Build a predicate that matches the ``date`` and ``hour`` partition of a timestamp."""
    return " AND ".join(
        f"{name} = {expr}" for name, expr in _date_and_hour_exprs(ts_ms)
    )


def _date_and_hour_exprs(ts_ms: str) -> list[tuple[str, str]]:
    date = f"date_from_unix_date(int({floor_to(ts_ms, DAY_MS)} div {DAY_MS}))"
    return list(
        zip(
            UTC_PARTITION_COLUMNS, (date, f"int(pmod({ts_ms}, {DAY_MS}) div {HOUR_MS})")
        )
    )


def report_window_ends(ts_ms: str) -> str:
    """Build an array of the end times of all sliding report windows containing a timestamp."""
    start = floor_to(ts_ms, REPORT_INTERVAL_MS)
    first_end = f"{start} + {REPORT_INTERVAL_MS}"
    last_end = f"{start} + {REPORT_WINDOW_MS}"
    return f"sequence({first_end}, {last_end}, {REPORT_INTERVAL_MS})"


def per_second(count: str) -> str:
    """Convert a count over one report window to a per-second rate."""
    return f"{count} / {REPORT_WINDOW_MS // SECOND_MS}"
