-- Visits per campaign and epoch-aligned hour, and how many came with a postback.
SELECT campaign_id, make_timestamp((CAST(epoch(created_at) AS BIGINT) // 3600) * 3600 * 1000000) AS hour,
       count(*) AS visits, count(postback_id) AS with_postback
FROM page_hits GROUP BY 1, 2
