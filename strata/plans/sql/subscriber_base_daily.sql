-- Subscriptions that exist and aren't unsubscribed at the midnight that ends each day, recounted day by day.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
standing AS (
    SELECT s.service_id, d.day, s.created_at < d.day + INTERVAL 1 DAY
           AND coalesce((SELECT arg_max(c.status_to, (c.created_at, c.id)) FROM subscription_status_changes c
                         WHERE c.subscription_id = s.id AND c.status_to IS NOT NULL
                           AND c.created_at < d.day + INTERVAL 1 DAY), 6) NOT IN (10, 99) AS counts
    FROM subscriptions s CROSS JOIN days d
)
SELECT service_id, day, count(*) FILTER (WHERE counts) AS subscribers FROM standing GROUP BY 1, 2
