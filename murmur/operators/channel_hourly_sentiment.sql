-- Per channel and UTC hour: rows, scored rows, mean score and label split.
SELECT channel, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS messages,
       count(sentiment_score) AS scored, avg(CAST(sentiment_score AS DOUBLE)) AS avg_score,
       count(*) FILTER (WHERE sentiment_score >= 0.05) AS positive,
       count(*) FILTER (WHERE sentiment_score <= -0.05) AS negative,
       count(*) FILTER (WHERE sentiment_score > -0.05 AND sentiment_score < 0.05) AS neutral
FROM (${scored_rows}) WHERE channel IS NOT NULL GROUP BY 1, 2
