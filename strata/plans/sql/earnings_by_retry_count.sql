-- Successful billing charges and earnings per service and retry count.
SELECT s.service_id, m.retry_count, count(*) AS charges,
       CAST(sum(m.cost) AS DECIMAL(38,2)) AS earned, CAST(sum(m.local_currency_cost) AS DECIMAL(38,2)) AS lc_earned
FROM subscription_messages m JOIN subscriptions s ON s.id = m.subscription_id
WHERE m.type = 2 AND m.status = 1
GROUP BY 1, 2
