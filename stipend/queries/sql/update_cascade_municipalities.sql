WITH asked(old_id, new_id) AS (FROM municipality_id_changes),
     held(id) AS (SELECT municipality_id FROM municipalities)
SELECT coalesce(new_id, place.municipality_id) AS municipality_id,
       place.municipality_id AS previous_id, municipality_name, state, count(amount) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM municipalities place LEFT JOIN payments USING (municipality_id)
LEFT JOIN (FROM $change_outcomes WHERE outcome = 'applied') ON old_id = place.municipality_id
GROUP BY 1, 2, 3, 4
