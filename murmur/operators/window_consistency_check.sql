-- Per UTC hour: rows, rows outside the hour their window text names, unparsable texts.
WITH p AS (SELECT "timestamp" AS ts,
                  CASE WHEN regexp_matches("window", '^\{\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}, \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\}$')
                       THEN timezone('UTC', try_cast(substr("window", 2, 19) AS TIMESTAMP)) END AS ws,
                  CASE WHEN regexp_matches("window", '^\{\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}, \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\}$')
                       THEN timezone('UTC', try_cast(substr("window", 23, 19) AS TIMESTAMP)) END AS we
           FROM raw_messages)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE ws IS NULL OR we IS NULL OR we - ws <> INTERVAL 1 HOUR OR ts < ws OR ts >= we) AS inconsistent,
       count(*) FILTER (WHERE ws IS NULL OR we IS NULL) AS unparsable
FROM p GROUP BY 1
