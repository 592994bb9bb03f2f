-- Confusion matrix of human majority label against the scorer's label.
WITH maj AS (${rater_majority_label}),
     sc AS (${sentiment_scores(rated_messages)})
SELECT majority AS human,
       CASE WHEN sc.sentiment_score IS NULL THEN NULL WHEN sc.sentiment_score >= 0.05 THEN 'positive'
            WHEN sc.sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS predicted,
       count(*) AS messages
FROM maj LEFT JOIN sc USING (message) WHERE majority IS NOT NULL GROUP BY 1, 2
