WITH together AS (
    SELECT municipality_id, 'place' AS kind FROM municipalities
    UNION ALL BY NAME SELECT municipality_id, 'stored' AS kind, amount FROM payments
    UNION ALL BY NAME
    SELECT municipality_id, if(person_id IS NULL, 'mention', 'added') AS kind,
           if(person_id IS NULL, NULL, amount) AS amount,
           if(person_id IN (SELECT person_id FROM persons), NULL, person_id) AS unseen_person
    FROM $checked_staging WHERE valid
)
SELECT municipality_id, NOT bool_or(kind = 'place') AS is_new,
       count(*) FILTER (kind = 'added') AS added_payments,
       count(DISTINCT unseen_person) AS added_persons, count(amount) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM together GROUP BY 1 HAVING bool_or(kind <> 'stored')
