-- The reason for each of the `commits` (seq, ms), given `read_sets` and `write_sets`. A commit
-- wins if it read something and no earlier commit that threatens it wins. Only one set of winners
-- fits that rule, and applying the rule over and over arrives at it.
threats AS MATERIALIZED (
    SELECT c.seq, rival.seq AS rival_seq, read_ms IS NOT NULL AS to_read
    FROM (FROM read_sets FULL JOIN write_sets USING (seq, account_key))
    JOIN commits c USING (seq)
    JOIN (FROM write_sets JOIN commits USING (seq)) rival USING (account_key)
    WHERE rival.ms BETWEEN coalesce(read_ms, c.ms) AND c.ms
        AND (rival.ms, rival.seq) < (c.ms, c.seq)
),
guesses(n, winners) AS (
    SELECT 0, []::BIGINT[]
    UNION ALL
    SELECT n + 1, next FROM guesses, (
        SELECT list(DISTINCT seq ORDER BY seq) AS next FROM read_sets WHERE seq NOT IN (
            SELECT seq FROM threats WHERE rival_seq IN (SELECT unnest(winners) FROM guesses))
    ) WHERE next <> winners
),
defeats AS (
    FROM threats WHERE rival_seq IN (SELECT unnest(arg_max(winners, n)) FROM guesses)
),
reasons AS (
    SELECT seq,
        CASE
            WHEN seq NOT IN (SELECT seq FROM read_sets) THEN 'NO_READ'
            WHEN seq IN (SELECT seq FROM defeats WHERE to_read) THEN 'STALE_READ'
            WHEN seq IN (SELECT seq FROM defeats) THEN 'WRITE_CONFLICT'
            ELSE 'OK'
        END AS reason
    FROM commits
)
