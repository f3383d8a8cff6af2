SELECT DISTINCT ON (person_id) person_id, person_name, tax_id, is_new FROM (
    SELECT *, false AS is_new FROM persons
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_persons
    WHERE person_id IS NOT NULL AND length(person_name) <= 150 AND coalesce(length(tax_id), 0) <= 14
) ORDER BY person_id, is_new, entered_at NULLS LAST, person_name, tax_id NULLS LAST
