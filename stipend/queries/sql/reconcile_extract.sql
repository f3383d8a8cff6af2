WITH offered AS (FROM $build_payments), kept AS (SELECT * EXCLUDE (payment_id) FROM payments),
sides AS (
    SELECT *, 0 AS side FROM (FROM offered INTERSECT ALL FROM kept)
    UNION ALL SELECT *, 1 FROM (FROM offered EXCEPT ALL FROM kept)
    UNION ALL SELECT *, -1 FROM (FROM kept EXCEPT ALL FROM offered)
)
SELECT payroll_month, municipality_id, count(*) FILTER (side = 0) AS matched,
       count(*) FILTER (side = 1) AS only_extract, count(*) FILTER (side = -1) AS only_stored,
       sum(side * amount)::DECIMAL(20, 2) AS amount_gap
FROM sides GROUP BY 1, 2
