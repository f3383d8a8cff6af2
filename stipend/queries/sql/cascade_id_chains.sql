WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM person_id_changes WHERE old_person_id <> new_person_id
), forking(id) AS (
    SELECT old_person_id FROM links GROUP BY 1 HAVING count(*) > 1
    UNION SELECT old_person_id FROM links JOIN forking ON new_person_id = id
), chains AS (
    SELECT old_person_id, final_person_id,
           CASE WHEN old_person_id IN (FROM forking) THEN 'ambiguous'
                WHEN in_loop THEN 'in_loop' END AS outcome
    FROM $resolve_id_chains WHERE old_person_id IN (SELECT person_id FROM persons)
)
FROM (
    WITH person_id_changes AS (SELECT * EXCLUDE (outcome) FROM chains WHERE outcome IS NULL)
    FROM $update_cascade_persons
)
UNION ALL BY NAME
SELECT old_person_id, outcome,
       (SELECT count(*) FROM payments WHERE person_id = old_person_id) AS payments_old
FROM chains WHERE outcome IS NOT NULL
