SELECT DISTINCT ON (municipality_id) municipality_id, municipality_name, state
FROM $checked_staging
WHERE municipality_id IS NOT NULL AND length(municipality_name) <= 100 AND length(state) <= 2
GROUP BY 1, 2, 3 ORDER BY municipality_id, state, count(*) DESC, municipality_name
