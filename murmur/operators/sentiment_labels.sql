-- Every raw row with its score and label at threshold 0.05.
SELECT channel, message, "timestamp", sentiment_score,
       CASE WHEN sentiment_score IS NULL THEN NULL WHEN sentiment_score >= 0.05 THEN 'positive'
            WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS label
FROM (${scored_rows})
