WITH members AS (
    SELECT model, model_records, unnest(json_keys(doc)) AS field, unnest(doc -> '$.*') AS value
    FROM (SELECT *, count(*) OVER (PARTITION BY model) AS model_records
          FROM parsed_rows WHERE source_id IS NOT NULL)
)
SELECT model, field,
       CASE coalesce(json_type(value), 'NULL')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS record_count,
       count(*) FILTER (coalesce(value::VARCHAR, 'null')
           IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')) AS unset_count,
       model_records
FROM members GROUP BY ALL
