-- Each offered payment with its outcome, once the usable offered persons are stored.
SELECT *, CASE WHEN payroll_month IS NULL OR reference_month IS NULL OR municipality_id IS NULL
                    OR person_id IS NULL OR amount IS NULL THEN 'missing_value'
               WHEN municipality_id NOT IN (SELECT municipality_id FROM municipalities)
                    THEN 'unknown_municipality'
               WHEN person_id NOT IN (SELECT person_id FROM $insert_if_absent) THEN 'unknown_person'
               ELSE 'inserted' END AS outcome
FROM new_payments
