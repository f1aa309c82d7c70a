-- Attempted, successful and failed messages with amounts per service of account 12, February 2024.
WITH m AS (
    SELECT s.service_id, m.type, m.status, m.cost
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
), agg AS (
    SELECT service_id,
           nullif(count(*) FILTER (WHERE type = 2), 0) AS attempted,
           sum(cost) FILTER (WHERE type = 2) AS total,
           nullif(count(*) FILTER (WHERE status = 1), 0) AS successful,
           sum(cost) FILTER (WHERE status = 1) AS revenue,
           nullif(count(*) FILTER (WHERE status = 5), 0) AS failed
    FROM m GROUP BY service_id
)
SELECT ms.name, ms.id, a.attempted, CAST(a.total AS DECIMAL(38,2)) AS total, a.successful,
       CAST(a.revenue AS DECIMAL(38,2)) AS revenue, a.failed
FROM message_services ms LEFT JOIN agg a ON a.service_id = ms.id
WHERE ms.account_id = 12
