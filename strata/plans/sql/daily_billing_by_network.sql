-- Daily billing attempts, successes, failures and revenue per service and carrier network.
SELECT CAST(m.created_at AS DATE) AS day, s.service_id, s.network_id,
       count(*) FILTER (WHERE m.status <> 6) AS attempts,
       count(*) FILTER (WHERE m.status = 1) AS successes,
       count(*) FILTER (WHERE m.status = 5) AS failures,
       CAST(coalesce(sum(m.cost) FILTER (WHERE m.status = 1), 0) AS DECIMAL(38,2)) AS revenue
FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
WHERE m.type = 2
GROUP BY 1, 2, 3
