-- First unsubscribe, whole days lasted and whether the subscription came back afterwards.
WITH f AS (
    SELECT subscription_id, min(created_at) AS first_unsubscribed_at
    FROM subscription_status_changes WHERE status_to IN (10, 99) GROUP BY subscription_id
)
SELECT s.id, s.service_id, s.created_at, f.first_unsubscribed_at,
       CASE WHEN f.first_unsubscribed_at IS NOT NULL THEN
            CAST(floor((epoch(f.first_unsubscribed_at) - epoch(s.created_at)) / 86400) AS BIGINT) END AS tenure_days,
       CASE WHEN f.first_unsubscribed_at IS NOT NULL THEN
            EXISTS (SELECT 1 FROM subscription_status_changes c
                    WHERE c.subscription_id = s.id AND c.status_to = 6 AND c.created_at > f.first_unsubscribed_at) END AS reactivated
FROM subscriptions s LEFT JOIN f ON f.subscription_id = s.id
