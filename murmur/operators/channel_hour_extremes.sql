-- Per channel: best and worst hour by mean score among hours with at least 20 scores.
WITH h AS (SELECT channel, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour,
                  count(sentiment_score) AS scored, avg(CAST(sentiment_score AS DOUBLE)) AS avg_score
           FROM (${scored_rows}) WHERE channel IS NOT NULL GROUP BY 1, 2),
     q AS (SELECT * FROM h WHERE scored >= 20)
SELECT channel, arg_max(hour, (avg_score, -epoch(hour))) AS best_hour, max(avg_score) AS best_avg,
       arg_min(hour, (avg_score, epoch(hour))) AS worst_hour, min(avg_score) AS worst_avg, count(*) AS hours
FROM q GROUP BY 1
