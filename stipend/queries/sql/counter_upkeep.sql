WITH accepted AS (
    SELECT municipality_id, person_id, date_trunc('week', entered_at)::DATE AS week_start
    FROM $screened_payments WHERE outcome = 'inserted' AND entered_at IS NOT NULL
), arrivals AS (
    SELECT municipality_id, min(coalesce(week_start, DATE '-infinity')) AS first_week
    FROM (FROM accepted UNION ALL BY NAME FROM payments) GROUP BY municipality_id, person_id
), batches AS (
    SELECT week_start, municipality_id, count(*) AS inserted_payments FROM accepted GROUP BY ALL
)
SELECT week_start, municipality_id, inserted_payments,
       count(*) FILTER (first_week < week_start) AS count_before,
       count(*) FILTER (first_week <= week_start) AS count_after
FROM batches JOIN arrivals USING (municipality_id) GROUP BY 1, 2, 3
