WITH compared AS (
    SELECT *, sum(amount) OVER place AS money, count(*) OVER place AS n
    FROM $year_payments WINDOW place AS (PARTITION BY municipality_id)
)
SELECT person_name, municipality_name, state, amount,
       (money * 100)::DOUBLE / (n * 100) AS municipality_avg
FROM compared JOIN persons USING (person_id)
WHERE amount * n > 2 * money ORDER BY amount DESC, payment_id
