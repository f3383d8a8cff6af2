SELECT if(state IN ('BA', 'PI', 'MA', 'PA', 'SE'), 'focus', 'other') AS state_group,
       count(*) AS payments, count_if(amount <= 700)::BIGINT AS low_payments,
       count(*) - low_payments AS high_payments,
       (100 * high_payments)::DOUBLE / count(*) AS high_pct
FROM $year_payments GROUP BY 1
