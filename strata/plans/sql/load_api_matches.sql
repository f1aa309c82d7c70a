-- Clean matches: distinct rows of known tracks with an offset, with the stream date.
SELECT DISTINCT m.*, CAST(m.stream_match_time AS DATE) AS stream_date
FROM api_matches_raw m
WHERE m.track_id IN (SELECT id FROM api_tracks) AND m.track_match_time IS NOT NULL
