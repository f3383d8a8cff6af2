SELECT state, count(*) FILTER (month(reference_month) = 1) AS persons_start,
       count(*) - persons_start AS persons_end, persons_end - persons_start AS person_change
FROM (SELECT DISTINCT state, person_id, reference_month FROM $year_payments)
WHERE reference_month IN (DATE '2024-01-01', DATE '2024-06-01')
GROUP BY state ORDER BY person_change DESC, state
