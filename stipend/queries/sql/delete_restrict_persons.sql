WITH asked(request_id, id) AS (FROM person_deletes), held(id) AS (SELECT person_id FROM persons),
     paid(id) AS (SELECT person_id FROM payments)
SELECT * RENAME (id AS person_id) FROM $delete_outcomes
