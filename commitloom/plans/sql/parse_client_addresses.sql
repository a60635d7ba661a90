WITH addresses AS (
    SELECT coalesce(client_address, '') AS address, string_split(address, ':') AS parts,
        CASE
            WHEN address = '' THEN 'MISSING'
            WHEN len(parts) <> 2 THEN 'NOT_TWO_PARTS'
            WHEN parts[1] = '' THEN 'EMPTY_HOST'
            WHEN NOT regexp_full_match(parts[2], '0*[1-9][0-9]{0,4}') THEN 'BAD_PORT'
            WHEN parts[2]::INT > 65535 THEN 'BAD_PORT'
        END AS problem
    FROM transfers
)
SELECT address AS client_address, if(problem IS NULL, parts[1], NULL) AS host,
    if(problem IS NULL, parts[2], NULL)::INT AS port, problem, count(*) AS n_transfers
FROM addresses GROUP BY ALL
