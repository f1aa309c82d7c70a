-- Clean message rows: distinct rows of known subscriptions, valid status, not sent before created.
SELECT DISTINCT m.*, CAST(m.created_at AS DATE) AS created_date
FROM subscription_messages m
WHERE m.subscription_id IN (SELECT id FROM subscriptions)
  AND m.status IN (1, 2, 3, 5, 6)
  AND NOT coalesce(m.sent_at < m.created_at, false)
