-- Clean subscriptions: known service and a known or missing status code, with the month of creation.
SELECT s.*, CAST(date_trunc('month', s.created_at) AS DATE) AS created_month
FROM subscriptions s
WHERE s.service_id IN (SELECT id FROM message_services)
  AND (s.status IS NULL OR s.status IN (1, 6, 10, 99))
