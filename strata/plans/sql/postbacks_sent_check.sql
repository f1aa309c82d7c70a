-- Stored postbacks-sent counter against the postback history.
SELECT s.id, s.postbacks_sent,
       count(h.id) FILTER (WHERE h.skimmed = 0) AS history_sent,
       count(h.id) FILTER (WHERE h.skimmed = 1) AS history_declined,
       s.postbacks_sent - count(h.id) FILTER (WHERE h.skimmed = 0) AS difference
FROM subscriptions s LEFT JOIN postback_history h ON h.subscription_id = s.id
GROUP BY s.id, s.postbacks_sent
