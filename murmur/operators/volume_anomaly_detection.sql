-- Active hours at least 4 population standard deviations above the channel's mean hourly count.
WITH h AS (SELECT channel, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS messages
           FROM raw_messages WHERE channel IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT channel, sum(messages) AS s, sum(messages * messages) AS ss,
                  epoch(max(hour) - min(hour)) / 3600 + 1 AS n FROM h GROUP BY 1),
     st AS (SELECT channel, s / n AS mean, sqrt(greatest(ss / n - (s / n) * (s / n), 0)) AS sd FROM s WHERE n >= 48)
SELECT h.channel, h.hour, h.messages, st.mean, st.sd,
       CASE WHEN st.sd > 0 THEN (h.messages - st.mean) / st.sd END AS z
FROM h JOIN st USING (channel)
WHERE h.messages >= st.mean + 4 * st.sd AND h.messages > 0
