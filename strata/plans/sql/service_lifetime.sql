-- Lifetime subscriber segments, billing, revenue, postback cost and profit per reportable service.
WITH svc AS (
    SELECT id, name FROM message_services WHERE type IN ('OptIn', 'Interval', 'UKAlert', 'Scheduled')
), billed AS (
    SELECT DISTINCT subscription_id FROM subscription_messages WHERE type = 2 AND status = 1
), seg AS (
    SELECT s.service_id, count(*) AS total_subs,
           count(*) FILTER (WHERE s.status <> 10) AS current_subs,
           count(*) FILTER (WHERE s.status = 6) AS active_subs,
           count(*) FILTER (WHERE b.subscription_id IS NOT NULL AND s.status NOT IN (6, 10)) AS inactive_subs,
           count(*) FILTER (WHERE b.subscription_id IS NULL AND s.status <> 10) AS unbilled_subs
    FROM subscriptions s LEFT JOIN billed b ON b.subscription_id = s.id
    GROUP BY s.service_id
), msg AS (
    SELECT s.service_id, count(*) AS attempted, count(*) FILTER (WHERE m.status = 1) AS successful,
           sum(m.cost) FILTER (WHERE m.status = 1) AS revenue_usd,
           sum(m.gbp_cost) FILTER (WHERE m.status = 1) AS revenue_gbp,
           sum(m.eur_cost) FILTER (WHERE m.status = 1) AS revenue_eur
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.type = 2 GROUP BY s.service_id
), cost AS (
    SELECT s.service_id, sum(c.cost) AS cost_usd
    FROM postback_history h JOIN subscriptions s ON s.id = h.subscription_id
    JOIN campaigns c ON c.id = s.campaign_id
    WHERE h.skimmed = 0 GROUP BY s.service_id
)
SELECT v.name, v.id, g.total_subs, g.current_subs, g.active_subs, g.inactive_subs, g.unbilled_subs,
       m.attempted, m.successful, m.attempted - m.successful AS failed,
       CAST(CAST((20000 * CAST(m.successful AS HUGEINT) + m.attempted) // (2 * m.attempted) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(18,2)) AS success_pct,
       CAST(m.revenue_usd AS DECIMAL(38,2)) AS revenue_usd, CAST(m.revenue_gbp AS DECIMAL(38,2)) AS revenue_gbp,
       CAST(m.revenue_eur AS DECIMAL(38,2)) AS revenue_eur, CAST(c.cost_usd AS DECIMAL(38,2)) AS cost_usd,
       CAST(m.revenue_usd - c.cost_usd AS DECIMAL(38,2)) AS profit_usd
FROM svc v JOIN seg g ON g.service_id = v.id
LEFT JOIN msg m ON m.service_id = v.id
LEFT JOIN cost c ON c.service_id = v.id
