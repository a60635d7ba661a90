WITH rejections AS (
    SELECT r.transaction_id, bool_or(status = 200) AS accepted,
        min(floor(epoch_us(received_at) / 1000)::BIGINT) FILTER (status = 412) AS rejected_ms,
        min(floor(epoch_us(sent_at) / 1000)::BIGINT) AS read_ms
    FROM responses r LEFT JOIN client_calls c
        ON c.request_uid = r.request_uid AND request_type = 'READ'
    WHERE r.transaction_id <> '' GROUP BY r.transaction_id HAVING rejected_ms IS NOT NULL
), keys AS (
    SELECT DISTINCT transaction_id, unnest([e.account_key FOR e IN kvs]) AS account_key FROM responses
), writes AS (
    SELECT *, floor(epoch_us(applied_at) / 1000) AS applied_ms FROM store_writes WHERE stamp > 0
), checked AS (
    SELECT r.*, k.account_key,
        greatest(
            (SELECT max(stamp) FROM ({{opening_store}}) o
                WHERE o.account_key = k.account_key AND stamp > 0),
            (SELECT max(stamp) FROM writes w
                WHERE w.account_key = k.account_key AND applied_ms < read_ms)) AS held,
        (SELECT max(stamp) FROM writes w WHERE w.account_key = k.account_key AND stamp <= rejected_ms
            AND w.transaction_id NOT IN ('', r.transaction_id)) AS rival
    FROM rejections r LEFT JOIN keys k USING (transaction_id)
)
SELECT transaction_id,
    CASE
        WHEN count(account_key) = 0 OR read_ms IS NULL OR read_ms > rejected_ms THEN 'UNCHECKABLE'
        WHEN NOT bool_or(rival IS NOT NULL AND rival IS DISTINCT FROM held)
            THEN if(accepted, 'ALSO_ACCEPTED', 'UNEXPLAINED')
    END AS finding,
    read_ms, rejected_ms, count(account_key) AS n_keys
FROM checked GROUP BY transaction_id, accepted, read_ms, rejected_ms HAVING finding IS NOT NULL
