-- Per live campaign with visits in February 2024: conversion, postbacks, payout, revenue, profit, payout per 1,000 visits.
WITH live AS (
    SELECT id, name, cost FROM campaigns WHERE archived = 0 AND active = 1
), visits AS (
    SELECT campaign_id AS id, count(*) AS visits FROM page_hits
    WHERE created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY campaign_id
), subs AS (
    SELECT campaign_id AS id, count(*) AS subscriptions FROM subscriptions
    WHERE created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY campaign_id
), hist AS (
    SELECT s.campaign_id AS id,
           count(*) FILTER (WHERE h.skimmed = 0) AS postback_sent,
           count(*) FILTER (WHERE h.skimmed = 1) AS postback_declined,
           sum(CASE WHEN h.skimmed = 0 THEN c.cost ELSE 0 END) AS payout
    FROM postback_history h
    JOIN subscriptions s ON h.subscription_id = s.id
    LEFT JOIN campaigns c ON c.id = s.campaign_id
    WHERE h.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.campaign_id
), rev AS (
    SELECT s.campaign_id AS id, sum(m.cost) AS revenue
    FROM subscription_messages m JOIN subscriptions s ON m.subscription_id = s.id
    WHERE m.status = 1 AND m.sent_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
    GROUP BY s.campaign_id
), joined AS (
    SELECT l.id, l.name, v.visits, su.subscriptions, h.postback_sent, h.postback_declined,
           CAST(h.payout AS DECIMAL(38,2)) AS payout, CAST(r.revenue AS DECIMAL(38,2)) AS revenue,
           CAST(round(h.payout * 100) AS HUGEINT) AS payout_cents
    FROM live l JOIN visits v ON v.id = l.id
    LEFT JOIN subs su ON su.id = l.id
    LEFT JOIN hist h ON h.id = l.id
    LEFT JOIN rev r ON r.id = l.id
)
SELECT id, name, visits, subscriptions,
       CAST(CAST((20000 * CAST(subscriptions AS HUGEINT) + visits) // (2 * visits) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(18,2)) AS conversion_pct,
       postback_sent, postback_declined, payout, revenue,
       CAST(revenue - payout AS DECIMAL(38,2)) AS profit,
       CAST(CAST(sign(payout_cents) * ((2000 * abs(payout_cents) + visits) // (2 * visits)) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(18,2)) AS epcm
FROM joined
