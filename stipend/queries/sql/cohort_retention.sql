WITH paid AS (
    SELECT DISTINCT state, person_id, date_trunc('month', reference_month)::DATE AS owed,
           min(owed) OVER (PARTITION BY state, person_id) AS cohort_month
    FROM payments JOIN municipalities USING (municipality_id)
)
SELECT state, cohort_month, month,
       count(DISTINCT person_id) AS cohort_persons, count(*) FILTER (owed = month) AS paid_persons,
       (100 * paid_persons)::DOUBLE / cohort_persons AS paid_pct
FROM paid JOIN (SELECT DISTINCT state, owed AS month FROM paid) USING (state)
WHERE month >= cohort_month GROUP BY 1, 2, 3
