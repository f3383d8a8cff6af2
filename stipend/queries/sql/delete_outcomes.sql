-- Expects `asked` (request_id, id), `held` (id) and `paid` (id, one row per payment).
WITH facts AS (
    SELECT request_id, id, (SELECT count(*) FROM paid WHERE paid.id = asked.id) AS payments,
           id IN (FROM held) AS is_held
    FROM (SELECT DISTINCT * FROM asked WHERE COLUMNS(*) IS NOT NULL) asked
), outcomes AS (
    SELECT *, CASE WHEN is_held AND payments > 0 THEN 'blocked'
                   WHEN bool_or(is_held AND payments > 0) OVER (PARTITION BY request_id)
                        THEN 'refused'
                   WHEN is_held THEN 'deleted' ELSE 'absent' END AS outcome
    FROM facts
)
SELECT * EXCLUDE (is_held),
       is_held AND NOT bool_or(outcome = 'deleted') OVER (PARTITION BY id) AS still_stored
FROM outcomes
