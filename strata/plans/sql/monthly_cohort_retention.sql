-- Subscriptions per service and month of creation still subscribed 30 days after they started.
WITH flagged AS (
    SELECT s.service_id, CAST(date_trunc('month', s.created_at) AS DATE) AS cohort_month,
           EXISTS (SELECT 1 FROM subscription_status_changes c
                   WHERE c.subscription_id = s.id AND c.status_to IN (10, 99)
                     AND c.created_at < s.created_at + INTERVAL 30 DAY) AS left_early
    FROM subscriptions s
), agg AS (
    SELECT service_id, cohort_month, count(*) AS subscriptions, count(*) FILTER (WHERE NOT left_early) AS retained_30d
    FROM flagged GROUP BY service_id, cohort_month
)
SELECT service_id, cohort_month, subscriptions, retained_30d,
       CAST(CAST((20000 * CAST(retained_30d AS HUGEINT) + subscriptions) // (2 * subscriptions) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(18,2)) AS retained_pct
FROM agg
