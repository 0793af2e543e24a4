-- Each record with those header members that are of the right JSON kind.
SELECT *,
    if(json_type(doc, '$.source.schema') = 'VARCHAR', doc ->> '$.source.schema', NULL) AS schema_name,
    if(json_type(doc, '$.source.table') = 'VARCHAR', doc ->> '$.source.table', NULL) AS table_name,
    if(json_type(doc, '$.op') = 'VARCHAR', doc ->> '$.op', NULL) AS op,
    TRY_CAST(regexp_extract(doc -> '$.source.lsn', '^-?\d+$') AS BIGINT) AS lsn,
    TRY_CAST(regexp_extract(doc -> '$.source.txId', '^-?\d+$') AS BIGINT) AS tx_id,
    TRY_CAST(regexp_extract(doc -> '$.source.ts_ms', '^-?\d+$') AS BIGINT) AS ts_ms,
    TRY_CAST(regexp_extract(doc -> '$.ts_ms', '^-?\d+$') AS BIGINT) AS capture_ms,
    TRY_CAST(
        regexp_extract(if(op = 'd', doc -> '$.before.id', doc -> '$.after.id'), '^-?\d+$') AS BIGINT
    ) AS id
FROM feed_documents
