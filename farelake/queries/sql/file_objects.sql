-- The objects in the history files; one null object for a malformed file.
SELECT file_name, generate_subscripts(docs, 1) AS file_position, unnest(docs) AS doc
FROM (
    SELECT
        file_name,
        CASE
            WHEN NOT json_valid(content) THEN [NULL::JSON]
            WHEN json_type(content) = 'ARRAY'
                THEN [x FOR x IN json_extract(content, '$[*]') IF json_type(x) = 'OBJECT']
            ELSE [content::JSON]
        END AS docs
    FROM ride_files
    WHERE NOT regexp_full_match(content, '\s*')
)
