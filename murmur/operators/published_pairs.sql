-- The (channel, message) pair of every raw row, duplicates and nulls kept.
SELECT channel, message FROM raw_messages
