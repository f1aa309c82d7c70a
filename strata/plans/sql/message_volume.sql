-- Messages per epoch-aligned hour, outcome and service name, February 2024, ascending by time.
SELECT make_timestamp((CAST(epoch(m.created_at) AS BIGINT) // 3600) * 3600 * 1000000) AS time,
       CASE WHEN m.status = 1 THEN 'Successful' ELSE 'Other' END AS status_code,
       ms.name AS service_name,
       count(*) AS messages
FROM subscription_messages m
LEFT JOIN subscriptions s ON s.id = m.subscription_id
LEFT JOIN message_services ms ON ms.id = s.service_id
WHERE m.created_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
GROUP BY 1, 2, 3
ORDER BY 1
