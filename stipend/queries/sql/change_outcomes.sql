-- Expects `asked` (old_id, new_id) and `held` (id).
SELECT *, CASE WHEN old_id NOT IN (FROM held) THEN 'unknown'
               WHEN count(*) OVER (PARTITION BY old_id) > 1 THEN 'ambiguous'
               WHEN new_id IN (FROM held) OR count(*) OVER (PARTITION BY new_id) > 1
                    THEN 'collision'
               ELSE 'applied' END AS outcome
FROM (SELECT DISTINCT * FROM asked WHERE old_id <> new_id)
