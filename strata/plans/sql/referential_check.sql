-- Rows checked and orphans per foreign-key relation.
SELECT 'subscription_messages.subscription_id->subscriptions.id' AS relation, count(*) AS checked,
       count(*) FILTER (WHERE subscription_id NOT IN (SELECT id FROM subscriptions)) AS orphans
FROM subscription_messages WHERE subscription_id IS NOT NULL
UNION ALL
SELECT 'subscriptions.service_id->message_services.id', count(*),
       count(*) FILTER (WHERE service_id NOT IN (SELECT id FROM message_services))
FROM subscriptions WHERE service_id IS NOT NULL
UNION ALL
SELECT 'subscriptions.campaign_id->campaigns.id', count(*),
       count(*) FILTER (WHERE campaign_id NOT IN (SELECT id FROM campaigns))
FROM subscriptions WHERE campaign_id IS NOT NULL
UNION ALL
SELECT 'subscriptions.postback_id->postbacks.id', count(*),
       count(*) FILTER (WHERE postback_id NOT IN (SELECT id FROM postbacks))
FROM subscriptions WHERE postback_id IS NOT NULL
UNION ALL
SELECT 'page_hits.campaign_id->campaigns.id', count(*),
       count(*) FILTER (WHERE campaign_id NOT IN (SELECT id FROM campaigns))
FROM page_hits WHERE campaign_id IS NOT NULL
UNION ALL
SELECT 'campaigns.postback_id->postbacks.id', count(*),
       count(*) FILTER (WHERE postback_id NOT IN (SELECT id FROM postbacks))
FROM campaigns WHERE postback_id IS NOT NULL
UNION ALL
SELECT 'subscription_page_hit.page_hit_id->page_hits.id', count(*),
       count(*) FILTER (WHERE page_hit_id NOT IN (SELECT id FROM page_hits))
FROM subscription_page_hit WHERE page_hit_id IS NOT NULL
UNION ALL
SELECT 'postback_history.subscription_id->subscriptions.id', count(*),
       count(*) FILTER (WHERE subscription_id NOT IN (SELECT id FROM subscriptions))
FROM postback_history WHERE subscription_id IS NOT NULL
UNION ALL
SELECT 'api_matches_raw.track_id->api_tracks.id', count(*),
       count(*) FILTER (WHERE track_id NOT IN (SELECT id FROM api_tracks))
FROM api_matches_raw WHERE track_id IS NOT NULL
