WITH column_sets AS (
    SELECT schema_name, table_name, list_sort(json_keys(doc, '$.after')) AS names,
        array_to_string(names, ',') AS column_names,
        min(lsn) AS first_lsn, max(lsn) AS last_lsn, count(*) AS record_count
    FROM feed_events
    WHERE op <> 'd'
    GROUP BY schema_name, table_name, names
), ranked AS (
    SELECT *, lag(names) OVER (
        PARTITION BY schema_name, table_name ORDER BY first_lsn, column_names
    ) AS earlier
    FROM column_sets
)
SELECT * EXCLUDE (names, earlier),
    if(earlier IS NULL, NULL,
        coalesce(array_to_string([n FOR n IN names IF n NOT IN earlier], ','), '')) AS added,
    if(earlier IS NULL, NULL,
        coalesce(array_to_string([n FOR n IN earlier IF n NOT IN names], ','), '')) AS removed
FROM ranked
