WITH monthly AS (
    SELECT person_id, date_trunc('month', reference_month)::DATE AS month, sum(amount) AS money
    FROM payments GROUP BY 1, 2
), gaps AS (
    SELECT *, date_diff('month', lag(month) OVER (PARTITION BY person_id ORDER BY month), month) - 1
                  AS gap
    FROM monthly
), spells AS (
    SELECT *, max(if(gap = 0, NULL, month)) OVER (PARTITION BY person_id ORDER BY month)
                  AS start_month
    FROM gaps
)
SELECT person_id, start_month, max(month) AS end_month, count(*)::INT AS months,
       sum(money)::DECIMAL(20, 2) AS total_amount, nullif(max(gap), 0)::INT AS gap_before
FROM spells GROUP BY 1, 2
