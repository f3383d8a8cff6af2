WITH RECURSIVE successors AS (
    SELECT old_person_id AS id, min(new_person_id) AS successor FROM person_id_changes
    WHERE old_person_id <> new_person_id GROUP BY 1
), walks(origin, position, visited) AS (
    SELECT id, successor, [id] FROM successors
    UNION ALL
    SELECT origin, successor, list_append(visited, id) FROM walks JOIN successors ON id = position
    WHERE NOT list_contains(visited, id)
)
SELECT id AS old_person_id, position AS final_person_id, len(visited)::INT AS hops,
       position IS NULL AS in_loop
FROM successors
LEFT JOIN (FROM walks WHERE position NOT IN (SELECT id FROM successors)) ON origin = id
