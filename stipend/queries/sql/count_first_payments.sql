SELECT municipality_id, count(DISTINCT person_id) FILTER (payment_id IS NOT NULL) AS count_before,
       count(DISTINCT person_id) - count_before AS added,
       count(DISTINCT person_id) AS beneficiary_count
FROM municipalities
LEFT JOIN (FROM payments UNION ALL BY NAME FROM new_payments) USING (municipality_id) GROUP BY 1
