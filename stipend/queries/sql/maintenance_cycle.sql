-- places_N, people_N and paid_N are the three tables as step N leaves them.
WITH extracted AS (FROM $checked_staging WHERE valid AND person_id IS NOT NULL),
places_0(id) AS (SELECT municipality_id FROM municipalities),
paid_0 AS (SELECT municipality_id, person_id, amount FROM payments),
places_1(id) AS (FROM places_0 UNION SELECT municipality_id FROM extracted),
people_1(id) AS (SELECT person_id FROM persons UNION SELECT person_id FROM extracted),
paid_1 AS (SELECT municipality_id, person_id, amount FROM $merge_republished_extract),
people_2(id) AS (FROM people_1 UNION SELECT person_id FROM $insert_if_absent),
paid_2 AS (
    FROM paid_1 UNION ALL
    SELECT municipality_id, person_id, amount FROM $screened_payments
    WHERE outcome <> 'missing_value'
      AND municipality_id IN (FROM places_1) AND person_id IN (FROM people_2)
),
renumbered AS (
    WITH asked(old_id, new_id) AS (FROM person_id_changes), held AS (FROM people_2)
    FROM $change_outcomes WHERE outcome = 'applied'
),
people_3(id) AS (SELECT coalesce(new_id, id) FROM people_2 LEFT JOIN renumbered ON old_id = id),
paid_3 AS (
    SELECT municipality_id, coalesce(new_id, person_id) AS person_id, amount
    FROM paid_2 LEFT JOIN renumbered ON old_id = person_id
),
recoded AS (
    WITH asked(old_id, new_id) AS (FROM municipality_id_changes), held AS (FROM places_1)
    FROM $change_outcomes WHERE outcome = 'applied'
),
places_4(id) AS (SELECT coalesce(new_id, id) FROM places_1 LEFT JOIN recoded ON old_id = id),
paid_4 AS (
    SELECT coalesce(new_id, municipality_id) AS municipality_id, person_id, amount
    FROM paid_3 LEFT JOIN recoded ON old_id = municipality_id
),
people_5(id) AS (
    WITH asked(request_id, id) AS (FROM person_deletes), held AS (FROM people_3),
         paid(id) AS (SELECT person_id FROM paid_4)
    FROM held EXCEPT SELECT id FROM $delete_outcomes WHERE outcome = 'deleted'
),
places_6(id) AS (
    WITH asked(request_id, id) AS (FROM municipality_deletes), held AS (FROM places_4),
         paid(id) AS (SELECT municipality_id FROM paid_4)
    FROM held EXCEPT SELECT id FROM $delete_outcomes WHERE outcome = 'deleted'
),
all_places(step, municipality_id) AS (
    SELECT 0, * FROM places_0 UNION ALL SELECT unnest([1, 2, 3]), * FROM places_1
    UNION ALL SELECT unnest([4, 5]), * FROM places_4 UNION ALL SELECT 6, * FROM places_6
),
all_paid AS (
    SELECT 0 AS step, * FROM paid_0 UNION ALL SELECT 1, * FROM paid_1
    UNION ALL SELECT 2, * FROM paid_2 UNION ALL SELECT 3, * FROM paid_3
    UNION ALL SELECT unnest([4, 5, 6]), * FROM paid_4
),
all_people(step, stored_persons) AS (
    SELECT 0, count(*) FROM persons UNION ALL SELECT 1, count(*) FROM people_1
    UNION ALL SELECT unnest([2, 3, 4]), count(*) FROM people_2
    UNION ALL SELECT unnest([5, 6]), count(*) FROM people_5
)
SELECT step, municipality_id, count(amount) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
       count(DISTINCT person_id) AS beneficiary_count, stored_persons
FROM all_places LEFT JOIN all_paid USING (step, municipality_id) JOIN all_people USING (step)
GROUP BY ALL
