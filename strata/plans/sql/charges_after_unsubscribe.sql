-- Successful charges made while the latest earlier status change was an unsubscribe.
SELECT DISTINCT m.id, m.subscription_id, s.service_id, m.created_at AS charged_at, c.status_to,
       c.created_at AS status_changed_at, m.cost, m.local_currency_cost
FROM subscription_messages m
JOIN subscriptions s ON s.id = m.subscription_id
JOIN subscription_status_changes c ON c.subscription_id = m.subscription_id
WHERE m.type = 2 AND m.status = 1 AND c.status_to IN (10, 99) AND c.created_at < m.created_at
  AND NOT EXISTS (SELECT 1 FROM subscription_status_changes l
                  WHERE l.subscription_id = c.subscription_id AND l.status_to IS NOT NULL
                    AND l.created_at < m.created_at
                    AND (l.created_at > c.created_at OR (l.created_at = c.created_at AND l.id > c.id)))
