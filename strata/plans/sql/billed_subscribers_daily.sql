-- Distinct subscribers successfully billed, and charges, per service and day of sending.
SELECT s.service_id, CAST(m.sent_at AS DATE) AS day,
       count(DISTINCT m.subscription_id) AS billed_subscribers, count(*) AS charges
FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
WHERE m.type = 2 AND m.status = 1 AND m.sent_at IS NOT NULL
GROUP BY 1, 2
