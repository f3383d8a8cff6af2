WITH firsts AS (
    SELECT DISTINCT ON (person_id) person_id, municipality_id
    FROM new_payments SEMI JOIN municipalities USING (municipality_id)
    SEMI JOIN new_persons USING (person_id) ANTI JOIN persons USING (person_id)
    WHERE reference_month IS NOT NULL ORDER BY person_id, reference_month, municipality_id
)
SELECT municipality_id, count(person_id) AS beneficiary_count
FROM municipalities LEFT JOIN firsts USING (municipality_id) GROUP BY 1
