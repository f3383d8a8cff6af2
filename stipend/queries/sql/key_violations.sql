SELECT person_id, count(*) AS row_count FROM (FROM persons UNION ALL BY NAME FROM new_persons)
GROUP BY 1 HAVING person_id IS NULL OR count(*) > 1
