SELECT DISTINCT ON (person_id) person_id, person_name, tax_id
FROM $checked_staging
WHERE person_id IS NOT NULL AND length(person_name) <= 150 AND coalesce(length(tax_id), 0) <= 14
ORDER BY person_id, person_name, tax_id NULLS LAST
