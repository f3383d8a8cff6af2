WITH loaded AS (
    SELECT person_id, amount, date_trunc('month', payroll_month)::DATE AS month,
           min(month) OVER (PARTITION BY person_id) AS first_month
    FROM $checked_staging WHERE valid AND person_id IS NOT NULL
)
SELECT month AS payroll_month, count(*) AS payments, count(*) AS distinct_ids,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       count(DISTINCT person_id) FILTER (month = first_month) AS first_time_persons
FROM loaded GROUP BY month
