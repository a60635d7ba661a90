WITH RECURSIVE {{versioned_validation}}
SELECT * FROM verdicts
