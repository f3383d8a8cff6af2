SELECT municipality_id, municipality_name, state, count(DISTINCT person_id) AS beneficiary_count
FROM municipalities LEFT JOIN payments USING (municipality_id) GROUP BY ALL
