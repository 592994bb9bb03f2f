-- Per channel: least-squares slope and intercept of daily mean score against day number.
WITH d AS (SELECT channel, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  avg(CAST(sentiment_score AS DOUBLE)) AS y, count(sentiment_score) AS k
           FROM (${scored_rows}) WHERE channel IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT channel, y, CAST(day - DATE '2024-05-01' AS DOUBLE) AS x FROM d WHERE k >= 10)
SELECT channel, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM p GROUP BY 1 HAVING count(*) >= 5
