-- The variance comes from exact sums of whole cents.
WITH sums AS (
    SELECT state, min(amount) AS min_amount, max(amount) AS max_amount, count(*) AS n,
           sum(cents) AS money, sum(cents * cents) AS squares
    FROM (SELECT *, (amount * 100)::HUGEINT AS cents FROM $year_payments) GROUP BY state
)
SELECT state, min_amount, max_amount, money::DOUBLE / (n * 100) AS avg_amount,
       sqrt((n * squares - money * money)::DOUBLE / nullif(n * (n - 1), 0)) / 100 AS stddev_amount
FROM sums ORDER BY stddev_amount DESC NULLS FIRST, state
