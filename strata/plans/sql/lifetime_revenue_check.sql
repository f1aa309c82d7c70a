-- Stored lifetime revenue against successful billing charges, each message id counted once.
WITH charges AS (
    SELECT subscription_id, sum(cost) AS billed FROM (
        SELECT DISTINCT subscription_id, id, cost FROM subscription_messages WHERE type = 2 AND status = 1
    ) GROUP BY subscription_id
)
SELECT s.id, s.service_id, s.lifetime_revenue,
       CAST(coalesce(c.billed, 0) AS DECIMAL(38,2)) AS billed_revenue,
       CAST(s.lifetime_revenue - coalesce(c.billed, 0) AS DECIMAL(38,2)) AS difference
FROM subscriptions s LEFT JOIN charges c ON c.subscription_id = s.id
