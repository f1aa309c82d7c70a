-- Daily visits, subscriptions, postbacks sent, payout and revenue per campaign.
WITH v AS (
    SELECT campaign_id AS id, CAST(created_at AS DATE) AS day, count(*) AS visits
    FROM page_hits WHERE campaign_id IN (SELECT id FROM campaigns) GROUP BY 1, 2
), s AS (
    SELECT campaign_id AS id, CAST(created_at AS DATE) AS day, count(*) AS n FROM subscriptions GROUP BY 1, 2
), p AS (
    SELECT s.campaign_id AS id, CAST(h.created_at AS DATE) AS day, count(*) AS n
    FROM postback_history h JOIN subscriptions s ON s.id = h.subscription_id
    WHERE h.skimmed = 0 GROUP BY 1, 2
), r AS (
    SELECT s.campaign_id AS id, CAST(m.sent_at AS DATE) AS day, sum(m.cost) AS revenue
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.status = 1 GROUP BY 1, 2
)
SELECT v.id, v.day, v.visits, coalesce(s.n, 0) AS subscriptions, coalesce(p.n, 0) AS postback_sent,
       CAST(c.cost * coalesce(p.n, 0) AS DECIMAL(38,2)) AS payout,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM v JOIN campaigns c ON c.id = v.id
LEFT JOIN s ON s.id = v.id AND s.day = v.day
LEFT JOIN p ON p.id = v.id AND p.day = v.day
LEFT JOIN r ON r.id = v.id AND r.day = v.day
