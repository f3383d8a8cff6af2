SELECT count(*) AS total_persons, count(*) FILTER (months = 6) AS continuous_persons,
       (0.01 * ((20000 * continuous_persons + total_persons) // nullif(2 * total_persons, 0))
       )::DECIMAL(5, 2) AS continuous_pct
FROM (SELECT count(DISTINCT month(reference_month)) AS months FROM $year_payments
      WHERE municipality_name = 'UBERLANDIA' AND state = 'MG' GROUP BY person_id)
