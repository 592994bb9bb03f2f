-- Per channel and active UTC hour: the hour's mean score and the trailing three-hour mean.
WITH s AS (SELECT channel, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, sentiment_score
           FROM (${scored_rows}) WHERE channel IS NOT NULL),
     h AS (SELECT channel, hour, avg(CAST(sentiment_score AS DOUBLE)) AS avg_score FROM s GROUP BY 1, 2)
SELECT h.channel, h.hour, h.avg_score,
       (SELECT avg(CAST(x.sentiment_score AS DOUBLE)) FROM s x
        WHERE x.channel = h.channel AND x.hour > h.hour - INTERVAL 3 HOUR AND x.hour <= h.hour) AS moving_avg,
       (SELECT count(x.sentiment_score) FROM s x
        WHERE x.channel = h.channel AND x.hour > h.hour - INTERVAL 3 HOUR AND x.hour <= h.hour) AS window_scored
FROM h
