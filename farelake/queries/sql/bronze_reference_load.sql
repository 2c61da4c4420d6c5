-- uses: delivered_entries
WITH kinds AS (
    SELECT
        source,
        field,
        list(DISTINCT json_type(doc -> field)) FILTER ((doc ->> field) IS NOT NULL) AS seen
    FROM (SELECT source, doc, unnest(json_keys(doc)) AS field FROM delivered_entries)
    GROUP BY ALL
), schemas AS (
    SELECT
        source,
        string_agg(field || ':' || CASE
            WHEN seen <@ ['BIGINT', 'UBIGINT'] THEN 'bigint'
            WHEN seen <@ ['BIGINT', 'UBIGINT', 'DOUBLE'] THEN 'double'
            WHEN seen = ['BOOLEAN'] THEN 'boolean'
            ELSE 'string'
        END, ',' ORDER BY field) AS table_schema
    FROM kinds
    GROUP BY source
)
SELECT source || '_bronze' AS table_name, id AS entry_id, name AS entry_name, table_schema
FROM delivered_entries
JOIN schemas USING (source)
