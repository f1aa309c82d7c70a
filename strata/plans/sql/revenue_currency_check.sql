-- Successful billing revenue in USD, GBP and EUR per service with implied ratios and missing amounts.
WITH a AS (
    SELECT s.service_id, count(*) AS charges, sum(m.cost) AS usd, sum(m.gbp_cost) AS gbp, sum(m.eur_cost) AS eur,
           count(*) FILTER (WHERE m.cost IS NULL OR m.gbp_cost IS NULL OR m.eur_cost IS NULL) AS missing_amounts
    FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
    WHERE m.type = 2 AND m.status = 1 GROUP BY 1
)
SELECT service_id, charges, CAST(usd AS DECIMAL(38,2)) AS revenue_usd, CAST(gbp AS DECIMAL(38,2)) AS revenue_gbp,
       CAST(eur AS DECIMAL(38,2)) AS revenue_eur, missing_amounts,
       CAST(gbp AS DOUBLE) / nullif(CAST(usd AS DOUBLE), 0) AS gbp_per_usd,
       CAST(eur AS DOUBLE) / nullif(CAST(usd AS DOUBLE), 0) AS eur_per_usd
FROM a
