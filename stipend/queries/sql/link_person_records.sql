WITH RECURSIVE named AS (
    SELECT person_id, tax_id, regexp_replace(trim(lower(person_name), ' '), ' +', ' ', 'g') AS name
    FROM persons WHERE tax_id <> ''
), links(one, other) AS (
    SELECT old_person_id, new_person_id FROM person_id_changes
    UNION SELECT new_person_id, old_person_id FROM person_id_changes
    UNION SELECT a.person_id, b.person_id FROM named a JOIN named b USING (tax_id, name)
), reached(person_id, id) AS (
    SELECT person_id, person_id FROM persons
    UNION SELECT person_id, other FROM reached JOIN links ON one = id
), members AS (
    SELECT person_id, min(id) AS group_id, count(*) AS group_size FROM reached
    WHERE id IN (SELECT person_id FROM persons) GROUP BY 1 HAVING count(*) > 1
), double_paid AS (
    SELECT group_id, date_trunc('month', reference_month) AS month
    FROM members JOIN payments USING (person_id) GROUP BY 1, 2 HAVING count(DISTINCT person_id) > 1
)
SELECT person_id, group_id, group_size, count(month) AS double_paid_months
FROM members LEFT JOIN double_paid USING (group_id) GROUP BY 1, 2, 3
