-- Rows and distinct rows of each raw table.
SELECT 'message_services' AS table_name, (SELECT count(*) FROM message_services) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM message_services)) AS distinct_rows
UNION ALL
SELECT 'campaigns' AS table_name, (SELECT count(*) FROM campaigns) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns)) AS distinct_rows
UNION ALL
SELECT 'postbacks' AS table_name, (SELECT count(*) FROM postbacks) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM postbacks)) AS distinct_rows
UNION ALL
SELECT 'page_hits' AS table_name, (SELECT count(*) FROM page_hits) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM page_hits)) AS distinct_rows
UNION ALL
SELECT 'subscription_page_hit' AS table_name, (SELECT count(*) FROM subscription_page_hit) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscription_page_hit)) AS distinct_rows
UNION ALL
SELECT 'subscriptions' AS table_name, (SELECT count(*) FROM subscriptions) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS distinct_rows
UNION ALL
SELECT 'postback_history' AS table_name, (SELECT count(*) FROM postback_history) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM postback_history)) AS distinct_rows
UNION ALL
SELECT 'subscription_status_changes' AS table_name, (SELECT count(*) FROM subscription_status_changes) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscription_status_changes)) AS distinct_rows
UNION ALL
SELECT 'subscription_messages' AS table_name, (SELECT count(*) FROM subscription_messages) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscription_messages)) AS distinct_rows
UNION ALL
SELECT 'api_tracks' AS table_name, (SELECT count(*) FROM api_tracks) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM api_tracks)) AS distinct_rows
UNION ALL
SELECT 'api_matches_raw' AS table_name, (SELECT count(*) FROM api_matches_raw) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM api_matches_raw)) AS distinct_rows
UNION ALL
SELECT 'bank_balance_history' AS table_name, (SELECT count(*) FROM bank_balance_history) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_balance_history)) AS distinct_rows
