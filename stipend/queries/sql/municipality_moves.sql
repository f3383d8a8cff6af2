WITH homes AS (
    SELECT person_id, date_trunc('month', reference_month) AS month, municipality_id
    FROM payments GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY person_id, month
                               ORDER BY sum(amount) DESC, municipality_id) = 1
), steps AS (
    SELECT person_id, municipality_id AS to_municipality_id,
           lag(municipality_id) OVER (PARTITION BY person_id ORDER BY month) AS from_municipality_id
    FROM homes
)
SELECT from_municipality_id, to_municipality_id, count(*) AS moves,
       count(DISTINCT person_id) AS persons
FROM steps WHERE from_municipality_id <> to_municipality_id GROUP BY 1, 2
