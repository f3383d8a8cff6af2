WITH paid AS (
    SELECT state, person_id, date_trunc('month', reference_month) AS m, sum(amount) AS money
    FROM payments JOIN municipalities USING (municipality_id) GROUP BY ALL
), compared AS (
    SELECT *, coalesce(money, 0) - coalesce(earlier, 0) AS change
    FROM paid
    FULL JOIN (SELECT state, person_id, m + INTERVAL 1 MONTH AS m, money AS earlier FROM paid)
    USING (state, person_id, m)
)
SELECT state, m::DATE AS month,
       sum(if(earlier IS NULL, change, 0))::DECIMAL(20, 2) AS newcomers,
       sum(if(money IS NULL, change, 0))::DECIMAL(20, 2) AS leavers,
       sum(if(money > earlier, change, 0))::DECIMAL(20, 2) AS raises,
       sum(if(money < earlier, change, 0))::DECIMAL(20, 2) AS cuts,
       sum(change)::DECIMAL(20, 2) AS net_change
FROM compared WHERE m > (SELECT min(m) FROM paid) AND m <= (SELECT max(m) FROM paid)
GROUP BY state, m
