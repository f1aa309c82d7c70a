-- Billing per reportable service of account 12 and carrier network, February 2024.
WITH svc AS (
    SELECT id, name FROM message_services
    WHERE account_id = 12 AND type IN ('OptIn', 'Interval', 'UKAlert', 'Scheduled')
), grp AS (
    SELECT DISTINCT svc.id, svc.name, s.network_id
    FROM svc LEFT JOIN subscriptions s ON s.service_id = svc.id
), subm AS (
    SELECT s.service_id, s.network_id,
           sum(CASE WHEN s.postbacks_sent IS NOT NULL THEN pb.lifetime_earnings END) AS cost,
           sum(s.lifetime_revenue) AS revenue
    FROM subscriptions s LEFT JOIN postbacks pb ON pb.id = s.postback_id
    WHERE s.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.service_id, s.network_id
), att AS (
    SELECT s.service_id, s.network_id, count(*) AS bill_attempts
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.type = 2 AND m.status <> 6
      AND m.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.service_id, s.network_id
), fail AS (
    SELECT s.service_id, s.network_id, count(*) AS bill_failed
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.status = 5
      AND m.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.service_id, s.network_id
), earn AS (
    SELECT s.service_id, s.network_id,
           sum(m.cost) AS earned, sum(m.local_currency_cost) AS lc_earned,
           sum(m.gbp_cost) AS gbp_earned, sum(m.eur_cost) AS eur_earned,
           coalesce(sum(CASE WHEN m.retry_count > 0 THEN m.cost END), 0) AS retry_earned,
           coalesce(sum(CASE WHEN m.retry_count > 0 THEN m.local_currency_cost END), 0) AS retry_lc_earned,
           coalesce(sum(CASE WHEN m.retry_count > 0 THEN m.gbp_cost END), 0) AS retry_gbp_earned,
           coalesce(sum(CASE WHEN m.retry_count > 0 THEN m.eur_cost END), 0) AS retry_eur_earned
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.type = 2 AND m.status = 1 AND m.account_id = 12
      AND m.sent_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.service_id, s.network_id
)
SELECT g.name, g.id, g.network_id,
       CAST(sm.cost AS DECIMAL(38,2)) AS cost, CAST(sm.revenue AS DECIMAL(38,2)) AS revenue,
       a.bill_attempts, f.bill_failed,
       CAST(e.earned AS DECIMAL(38,2)) AS earned, CAST(e.lc_earned AS DECIMAL(38,2)) AS lc_earned,
       CAST(e.gbp_earned AS DECIMAL(38,2)) AS gbp_earned, CAST(e.eur_earned AS DECIMAL(38,2)) AS eur_earned,
       CAST(e.retry_earned AS DECIMAL(38,2)) AS retry_earned,
       CAST(e.retry_lc_earned AS DECIMAL(38,2)) AS retry_lc_earned,
       CAST(e.retry_gbp_earned AS DECIMAL(38,2)) AS retry_gbp_earned,
       CAST(e.retry_eur_earned AS DECIMAL(38,2)) AS retry_eur_earned
FROM grp g
LEFT JOIN subm sm ON sm.service_id = g.id AND sm.network_id IS NOT DISTINCT FROM g.network_id
LEFT JOIN att a ON a.service_id = g.id AND a.network_id IS NOT DISTINCT FROM g.network_id
LEFT JOIN fail f ON f.service_id = g.id AND f.network_id IS NOT DISTINCT FROM g.network_id
LEFT JOIN earn e ON e.service_id = g.id AND e.network_id IS NOT DISTINCT FROM g.network_id
