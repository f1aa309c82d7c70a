-- Per campaign, archived included: visits, conversions, declined, postback payout and message revenue in February 2024.
WITH visits AS (
    SELECT campaign_id AS id, count(*) AS visits FROM page_hits
    WHERE created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY campaign_id
), conv AS (
    SELECT ph.campaign_id AS id, count(*) AS conversions
    FROM subscription_page_hit sph JOIN page_hits ph ON ph.id = sph.page_hit_id
    WHERE sph.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY ph.campaign_id
), declined AS (
    SELECT c.id, count(*) AS declined
    FROM campaigns c JOIN postbacks pb ON pb.id = c.postback_id
    JOIN subscriptions s ON s.postback_id = c.postback_id
    WHERE s.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY c.id
), payout AS (
    SELECT ph.campaign_id AS id, sum(pb.postback_cost) AS payout
    FROM page_hits ph JOIN postbacks pb ON pb.id = ph.postback_id
    WHERE ph.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY ph.campaign_id
), rev AS (
    SELECT ph.campaign_id AS id, sum(m.cost) AS revenue
    FROM page_hits ph JOIN postbacks pb ON pb.id = ph.postback_id
    JOIN subscription_page_hit sph ON sph.page_hit_id = ph.id
    JOIN subscription_messages m ON m.subscription_id = sph.subscription_id
    WHERE m.sent_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY ph.campaign_id
)
SELECT c.id, c.name, c.archived, v.visits, cv.conversions, d.declined,
       CAST(p.payout AS DECIMAL(38,2)) AS payout, CAST(r.revenue AS DECIMAL(38,2)) AS revenue
FROM campaigns c
LEFT JOIN visits v ON v.id = c.id
LEFT JOIN conv cv ON cv.id = c.id
LEFT JOIN declined d ON d.id = c.id
LEFT JOIN payout p ON p.id = c.id
LEFT JOIN rev r ON r.id = c.id
