-- Per service with billing in February 2024: new subscribers, unsubscribes, attempts, successes, delivery rate, revenue.
WITH msg AS (
    SELECT s.service_id, count(*) AS attempted, count(*) FILTER (WHERE m.status = 1) AS successful,
           sum(m.cost) FILTER (WHERE m.status = 1) AS revenue
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.type = 2 AND m.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.service_id
), subs AS (
    SELECT service_id, count(*) AS new_subscribers FROM subscriptions
    WHERE created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY service_id
), unsubs AS (
    SELECT s.service_id, count(DISTINCT c.id) AS unsubscribes
    FROM subscription_status_changes c JOIN subscriptions s ON s.id = c.subscription_id
    WHERE c.status_to IN (10, 99)
      AND c.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.service_id
)
SELECT ms.name, ms.id, su.new_subscribers, u.unsubscribes, m.attempted, m.successful,
       m.attempted - m.successful AS failed,
       CAST(CAST((20000 * CAST(m.successful AS HUGEINT) + m.attempted) // (2 * m.attempted) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(18,2)) AS delivery_pct,
       CAST(round(m.revenue, 2) AS DECIMAL(38,2)) AS revenue
FROM message_services ms JOIN msg m ON m.service_id = ms.id
LEFT JOIN subs su ON su.service_id = ms.id
LEFT JOIN unsubs u ON u.service_id = ms.id
