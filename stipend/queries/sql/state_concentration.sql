WITH states AS (
    SELECT state, sum(amount) AS money, sum(sum(amount)) OVER () AS all_money,
           count(DISTINCT person_id) AS persons, count(DISTINCT municipality_id) AS places
    FROM $year_payments GROUP BY state
)
SELECT state, money::DECIMAL(20, 2) AS total_amount,
       (money * 10000)::DOUBLE / nullif(all_money * 100, 0) AS pct_of_total,
       (SELECT sum(other.money * 10000) FROM states other
        WHERE sign(all_money) * (other.money - states.money) >= 0)::DOUBLE
           / nullif(all_money * 100, 0) AS cumulative_pct,
       (money * 100)::DOUBLE / (persons * 100) AS amount_per_person,
       (money * 100)::DOUBLE / (places * 100) AS amount_per_municipality
FROM states ORDER BY pct_of_total DESC, state
