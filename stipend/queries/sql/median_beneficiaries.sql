SELECT state, median(persons)::DOUBLE AS median_persons
FROM (SELECT state, municipality_name, count(DISTINCT person_id) AS persons
      FROM payments JOIN municipalities USING (municipality_id) GROUP BY ALL)
WHERE state <> 'DF' GROUP BY state ORDER BY median_persons DESC, state
