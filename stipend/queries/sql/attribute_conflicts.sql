WITH staged AS (FROM $checked_staging), spellings AS (
    SELECT attribute, key_id, text, count(*) AS n FROM (
        SELECT 'state' AS attribute, municipality_id AS key_id, state AS text FROM staged
        UNION ALL SELECT 'municipality_name', municipality_id, municipality_name FROM staged
        UNION ALL SELECT 'person_name', person_id, person_name FROM staged
        UNION ALL SELECT 'tax_id', person_id, tax_id FROM staged
    ) WHERE key_id IS NOT NULL AND text IS NOT NULL GROUP BY ALL
)
SELECT attribute, key_id, count(*) AS variants, sum(n)::BIGINT AS row_count,
       first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_rows
FROM spellings GROUP BY 1, 2 HAVING count(*) > 1
