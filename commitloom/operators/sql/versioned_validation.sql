-- The verdicts and accepted writes of the resolved requests, decided one after another.
resolved AS (SELECT DISTINCT *, floor(epoch_us(ts) / 1000)::BIGINT AS ms FROM resolved_requests),
entries AS (
    SELECT * FROM (
        SELECT seq, ms, transaction_id, request_type, generate_subscripts(kvs, 1)::INT AS pos,
            unnest(kvs, recursive := true)
        FROM resolved
    ) WHERE account_key IS NOT NULL
),
commits AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS turn,
        lag(seq) OVER (PARTITION BY transaction_id ORDER BY seq) AS previous_seq
    FROM resolved WHERE request_type = 'COMMIT'
),
turns AS MATERIALIZED (
    SELECT turn, ms,
        (SELECT list(e) FROM entries e
            WHERE e.request_type = 'READ' AND e.stamp <> 0 AND e.transaction_id = c.transaction_id
            AND e.seq < c.seq AND coalesce(e.seq > c.previous_seq, true)) AS reads,
        (SELECT coalesce(list(DISTINCT account_key), []) FROM entries e WHERE e.seq = c.seq)
            AS written
    FROM commits c
),
run(turn, reason, last_write) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, MAP()::MAP(VARCHAR, BIGINT)
    UNION ALL
    SELECT t.turn,
        CASE
            WHEN t.reads IS NULL THEN 'NO_READ'
            WHEN list_bool_or([last_write[r.account_key] <> r.stamp FOR r IN t.reads])
                THEN 'STALE_READ'
            WHEN list_bool_or([last_write[k] >= t.ms FOR k IN t.written]) THEN 'WRITE_CONFLICT'
            ELSE 'OK'
        END AS verdict,
        if(verdict = 'OK', map_concat(last_write, MAP(t.written, [t.ms FOR k IN t.written])),
            last_write)
    FROM run JOIN turns t ON t.turn = run.turn + 1
),
verdicts AS MATERIALIZED (
    SELECT seq, transaction_id, ms AS commit_ms, if(reason = 'OK', 200, 412) AS status, reason
    FROM commits JOIN run USING (turn)
),
accepted AS (
    SELECT DISTINCT seq, account_key, v.transaction_id, commit_ms
    FROM entries JOIN verdicts v USING (seq) WHERE status = 200
)
