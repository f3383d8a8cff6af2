WITH quick AS (
    SELECT state, median(beneficiary_count)::DOUBLE AS counter_median,
           count(*) FILTER (beneficiary_count = 0) AS unpaid,
           count(*) - count(DISTINCT municipality_name) AS namesakes
    FROM $add_counter WHERE state <> 'DF' GROUP BY state
)
SELECT state, counter_median, median_persons AS recounted_median,
       counter_median - median_persons AS gap, unpaid, namesakes
FROM quick LEFT JOIN $median_beneficiaries USING (state)
