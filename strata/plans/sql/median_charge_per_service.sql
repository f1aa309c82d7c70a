-- Lower median of successful billing charges per service, by row position.
WITH v AS (
    SELECT s.service_id, m.cost,
           row_number() OVER (PARTITION BY s.service_id ORDER BY m.cost) AS pos,
           count(*) OVER (PARTITION BY s.service_id) AS n
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.type = 2 AND m.status = 1 AND m.cost IS NOT NULL
)
SELECT service_id, n AS charges, cost AS median_cost FROM v WHERE pos = (n + 1) // 2
