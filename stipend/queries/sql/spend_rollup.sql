SELECT ['municipality', 'state', 'nation'][1 + grouping(state) + grouping(municipality_id)]
           AS level,
       state, municipality_id, coalesce(month, '2024') AS period, count(*) AS payments,
       sum(amount)::DECIMAL(20, 2) AS total_amount, count(DISTINCT person_id) AS persons
FROM (SELECT *, strftime(reference_month, '%Y-%m') AS month FROM $year_payments)
GROUP BY ROLLUP (state, municipality_id), ROLLUP (month) HAVING count(*) > 0
