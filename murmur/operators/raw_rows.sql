-- Every raw row as stored.
SELECT channel, message, "timestamp", "window" FROM raw_messages
