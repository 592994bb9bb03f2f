-- Every raw row with the UTC date and hour of its hour start.
SELECT channel, message, "timestamp", "window",
       CAST(timezone('UTC', time_bucket(INTERVAL 1 HOUR, "timestamp")) AS DATE) AS dt,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hr
FROM raw_messages
