-- Subscriptions and revenue of each campaign by stored campaign and by landing-page visit.
WITH earned AS (SELECT subscription_id, sum(cost) AS earned FROM (SELECT DISTINCT id, subscription_id, cost FROM subscription_messages WHERE status = 1) GROUP BY 1),
stored AS (SELECT id AS sub, campaign_id FROM subscriptions WHERE campaign_id IS NOT NULL),
visited AS (SELECT DISTINCT s.id AS sub, h.campaign_id FROM subscription_page_hit l JOIN page_hits h ON h.id = l.page_hit_id
            JOIN subscriptions s ON s.id = l.subscription_id WHERE h.campaign_id IS NOT NULL),
ids AS (SELECT campaign_id FROM stored UNION SELECT campaign_id FROM visited)
SELECT i.campaign_id,
       (SELECT count(*) FROM stored x WHERE x.campaign_id = i.campaign_id) AS stored_subscriptions,
       (SELECT count(*) FROM visited x WHERE x.campaign_id = i.campaign_id) AS visited_subscriptions,
       (SELECT count(*) FROM visited x JOIN stored y ON y.sub = x.sub AND y.campaign_id = x.campaign_id WHERE x.campaign_id = i.campaign_id) AS both_subscriptions,
       coalesce((SELECT sum(earned) FROM stored x JOIN earned e ON e.subscription_id = x.sub WHERE x.campaign_id = i.campaign_id), 0) AS stored_revenue,
       coalesce((SELECT sum(earned) FROM visited x JOIN earned e ON e.subscription_id = x.sub WHERE x.campaign_id = i.campaign_id), 0) AS visited_revenue
FROM ids i
