-- Whether each subscription was ever billed, how often, and when first.
SELECT s.id, s.service_id, count(m.id) > 0 AS ever_billed, count(m.id) AS billed_messages,
       min(m.created_at) AS first_billed_at
FROM subscriptions s
LEFT JOIN subscription_messages m ON m.subscription_id = s.id AND m.type = 2 AND m.status = 1
GROUP BY s.id, s.service_id
