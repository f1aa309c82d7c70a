-- Lifetime revenue per campaign and month in which its subscriptions started.
WITH paid AS (SELECT DISTINCT id, subscription_id, cost FROM subscription_messages WHERE status = 1 AND cost IS NOT NULL)
SELECT s.campaign_id, CAST(date_trunc('month', s.created_at) AS DATE) AS cohort_month, count(DISTINCT s.id) AS subscriptions,
       coalesce(sum(p.cost), 0) AS revenue,
       CAST((sign(coalesce(sum(p.cost), 0)) * floor(abs(coalesce(sum(p.cost), 0)) * 100 / count(DISTINCT s.id) + 0.5)) / 100 AS DECIMAL(18, 2)) AS revenue_per_subscription
FROM subscriptions s LEFT JOIN paid p ON p.subscription_id = s.id
WHERE s.campaign_id IS NOT NULL GROUP BY 1, 2
