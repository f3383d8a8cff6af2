WITH paid AS (
    SELECT DISTINCT state, person_id, month(reference_month) AS m FROM $year_payments
), persons_by_month AS (
    SELECT state, person_id, m, bool_or(is_now) AS here_now, bool_or(NOT is_now) AS here_before,
           bool_or(bool_or(is_now)) OVER person AS paid_now,
           bool_or(bool_or(NOT is_now)) OVER person AS paid_before
    FROM (SELECT *, true AS is_now FROM paid
          UNION ALL SELECT state, person_id, m + 1, false FROM paid)
    GROUP BY 1, 2, 3 WINDOW person AS (PARTITION BY person_id, m)
)
SELECT state, make_date(2024, m, 1) AS month, count(*) FILTER (here_now AND here_before) AS stayed,
       count(*) FILTER (NOT paid_before) AS entered,
       count(*) FILTER (paid_before AND NOT here_before) AS moved_in,
       count(*) FILTER (NOT paid_now) AS exited,
       count(*) FILTER (paid_now AND NOT here_now) AS moved_out,
       entered + moved_in - exited - moved_out AS net_change
FROM persons_by_month WHERE m BETWEEN 2 AND 6 GROUP BY state, m
