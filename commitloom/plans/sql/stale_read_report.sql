WITH RECURSIVE {{versioned_validation}}
SELECT r.seq, pos, account_key, coalesce(stamp, 0) AS seen_stamp, count(*) AS versions_behind,
    ms - min(commit_ms) AS stale_for_ms
FROM entries r JOIN accepted USING (account_key)
WHERE request_type = 'READ' AND commit_ms > seen_stamp AND commit_ms < ms
GROUP BY r.seq, pos, account_key, seen_stamp, ms
