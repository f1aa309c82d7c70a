-- Clean visit links: distinct rows whose visit and subscription both exist.
SELECT DISTINCT l.*
FROM subscription_page_hit l
WHERE l.page_hit_id IN (SELECT id FROM page_hits) AND l.subscription_id IN (SELECT id FROM subscriptions)
