-- The keyed entries of the READs and the COMMITs in `log`.
read_entries AS (
    SELECT * FROM (
        SELECT seq, ms, generate_subscripts(read_keys, 1)::INT AS pos,
            unnest(read_keys) AS account_key
        FROM log WHERE request_type = 'READ'
    ) WHERE account_key IS NOT NULL
),
write_entries AS (
    SELECT seq, ms, pos, entry.account_key, coalesce(entry.amount, 0) AS amount
    FROM (
        SELECT seq, ms, generate_subscripts(writes, 1)::INT AS pos, unnest(writes) AS entry
        FROM log WHERE request_type = 'COMMIT'
    ) WHERE entry.account_key IS NOT NULL
)
