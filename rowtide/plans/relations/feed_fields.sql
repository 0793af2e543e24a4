-- The direct members of every row image that is an object.
SELECT record_id, side, member.key AS field_name,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_kind,
    if(member.type = 'VARCHAR', member.value ->> '$', NULL) AS text_value,
    TRY_CAST(regexp_extract(member.value, '^-?\d+$') AS BIGINT) AS integer_value
FROM (
    SELECT record_id, 'before' AS side, doc -> '$.before' AS image FROM feed_documents
    UNION ALL
    SELECT record_id, 'after', doc -> '$.after' FROM feed_documents
), json_each(image) member
WHERE json_type(image) = 'OBJECT'
