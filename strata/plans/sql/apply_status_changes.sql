-- Current status per subscription: its latest non-null change by time then change id, else its own.
WITH ranked AS (
    SELECT c.subscription_id, c.status_to, c.created_at,
           row_number() OVER (PARTITION BY c.subscription_id ORDER BY c.created_at DESC, c.id DESC) AS rn
    FROM subscription_status_changes c WHERE c.status_to IS NOT NULL
)
SELECT s.id, coalesce(r.status_to, s.status) AS status, r.created_at AS status_changed_at
FROM subscriptions s LEFT JOIN ranked r ON r.subscription_id = s.id AND r.rn = 1
