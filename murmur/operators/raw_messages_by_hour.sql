-- Channel, message and time of every raw row with the UTC date and hour keys.
SELECT channel, message, "timestamp", dt, hr FROM (${raw_rows_with_hour_keys})
