WITH RECURSIVE versions AS (
    SELECT account_key, stamp, amount, nullif(transaction_id, '') AS writer,
        lead(writer) OVER (PARTITION BY account_key ORDER BY stamp) AS next_writer
    FROM ({{store_versions}})
),
reads AS (
    SELECT DISTINCT transaction_id AS reader, floor(epoch_us(received_at) / 1000)::BIGINT AS ms,
        entry.account_key, coalesce(entry.amount, 0) AS amount
    FROM (SELECT *, unnest(kvs) AS entry FROM responses)
    WHERE status = 0 AND transaction_id IN (SELECT writer FROM versions)
),
seen AS (
    SELECT reader, writer, next_writer FROM reads JOIN versions USING (account_key, amount)
    WHERE stamp <= ms AND writer IS DISTINCT FROM reader
    QUALIFY stamp = max(stamp) OVER (PARTITION BY reader, ms, account_key, amount)
),
edges AS MATERIALIZED (
    SELECT * FROM (
        SELECT writer AS source, next_writer AS target FROM versions
        UNION SELECT writer, reader FROM seen
        UNION SELECT reader, next_writer FROM seen
    ) WHERE source <> target
),
paths(source, target) AS (
    FROM edges
    UNION
    SELECT p.source, e.target FROM paths p JOIN edges e ON e.source = p.target
)
SELECT there.source AS transaction_id, min(there.target) AS group_id, count(*) AS group_size
FROM paths there JOIN paths back ON back.source = there.target AND back.target = there.source
GROUP BY there.source
