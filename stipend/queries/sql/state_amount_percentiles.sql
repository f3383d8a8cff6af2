-- Exact percentiles of whole cents have at most four decimal places.
SELECT state, n AS payments, round(q[1], 4) AS p25, round(q[2], 4) AS p50, round(q[3], 4) AS p75,
       round(q[4], 4) AS p99
FROM (SELECT state, count(*) AS n, quantile_cont(amount::DOUBLE, [0.25, 0.5, 0.75, 0.99]) AS q
      FROM $year_payments GROUP BY ROLLUP (state))
WHERE n > 0
