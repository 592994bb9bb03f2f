-- Shared: every raw row with the score of its message (null for a null message).
SELECT r.channel, r.message, r."timestamp", r."window", s.sentiment_score
FROM raw_messages r LEFT JOIN (${sentiment_scores(raw_messages)}) s ON s.message = r.message
