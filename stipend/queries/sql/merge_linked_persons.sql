WITH survivors AS (
    SELECT person_id AS old_id, coalesce(group_id, person_id) AS new_id
    FROM persons LEFT JOIN $link_person_records USING (person_id)
)
SELECT persons.*, count(DISTINCT old_id) - 1 AS merged_persons, count(payment_id) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM persons JOIN survivors ON new_id = persons.person_id
LEFT JOIN payments ON payments.person_id = old_id
GROUP BY ALL
