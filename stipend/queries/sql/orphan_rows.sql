SELECT * FROM (
    SELECT * EXCLUDE (entered_at),
           person_id IS NOT NULL
               AND NOT EXISTS (FROM persons WHERE person_id = offered.person_id)
               AND NOT EXISTS (FROM new_persons WHERE person_id = offered.person_id)
               AS missing_person,
           municipality_id IS NOT NULL
               AND NOT EXISTS (FROM municipalities WHERE municipality_id = offered.municipality_id)
               AS missing_municipality
    FROM new_payments offered
) WHERE missing_person OR missing_municipality
