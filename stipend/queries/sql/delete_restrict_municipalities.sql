WITH asked(request_id, id) AS (FROM municipality_deletes),
     held(id) AS (SELECT municipality_id FROM municipalities),
     paid(id) AS (SELECT municipality_id FROM payments)
SELECT * RENAME (id AS municipality_id) FROM $delete_outcomes
