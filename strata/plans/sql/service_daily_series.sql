-- Daily new subscribers, unsubscribes, billing attempts, successes and revenue per service.
WITH n AS (
    SELECT service_id, CAST(created_at AS DATE) AS day, count(*) AS c FROM subscriptions GROUP BY 1, 2
), u AS (
    SELECT s.service_id, CAST(c.created_at AS DATE) AS day, count(DISTINCT c.id) AS c
    FROM subscription_status_changes c JOIN subscriptions s ON s.id = c.subscription_id
    WHERE c.status_to IN (10, 99) GROUP BY 1, 2
), m AS (
    SELECT s.service_id, CAST(m.created_at AS DATE) AS day, count(*) AS attempted,
           count(*) FILTER (WHERE m.status = 1) AS successful,
           coalesce(sum(m.cost) FILTER (WHERE m.status = 1), 0) AS revenue
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.type = 2 GROUP BY 1, 2
), k AS (
    SELECT service_id, day FROM n UNION SELECT service_id, day FROM u UNION SELECT service_id, day FROM m
)
SELECT k.service_id, k.day, coalesce(n.c, 0) AS new_subscribers, coalesce(u.c, 0) AS unsubscribes,
       coalesce(m.attempted, 0) AS attempted, coalesce(m.successful, 0) AS successful,
       CAST(coalesce(m.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM k
LEFT JOIN n ON n.service_id IS NOT DISTINCT FROM k.service_id AND n.day = k.day
LEFT JOIN u ON u.service_id IS NOT DISTINCT FROM k.service_id AND u.day = k.day
LEFT JOIN m ON m.service_id IS NOT DISTINCT FROM k.service_id AND m.day = k.day
WHERE coalesce(n.c, 0) <> 0 OR coalesce(u.c, 0) <> 0 OR coalesce(m.attempted, 0) <> 0
   OR coalesce(m.successful, 0) <> 0 OR coalesce(m.revenue, 0) <> 0
