SELECT DISTINCT seq, if(read_keys IS NULL, 'DIRECT', 'LOOKUP') AS route,
    CASE request_type
        WHEN 'READ' THEN if(route = 'DIRECT', 'READ_WITHOUT_PAYLOAD', NULL)
        WHEN 'COMMIT' THEN if(route = 'LOOKUP', 'COMMIT_WITH_READ_PAYLOAD', NULL)
        ELSE 'UNKNOWN_TYPE'
    END AS problem,
    problem IS NULL AND coalesce(request_uid, '') <> '' AS gets_response
FROM requests
