SELECT *, greatest(0, max(ms) OVER (
    ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms) AS lateness_ms
FROM ({{request_log}})
