WITH asked(old_id, new_id) AS (FROM person_id_changes), held(id) AS (SELECT person_id FROM persons),
outcomes AS (FROM $change_outcomes), afterwards AS (
    SELECT coalesce(new_id, person_id) AS id
    FROM payments LEFT JOIN (FROM outcomes WHERE outcome = 'applied') ON old_id = person_id
)
SELECT old_id AS old_person_id, new_id AS new_person_id, outcome,
       (SELECT count(*) FROM afterwards WHERE id = old_id) AS payments_old,
       (SELECT count(*) FROM afterwards WHERE id = new_id) AS payments_new
FROM outcomes
