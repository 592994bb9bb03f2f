-- Every record of the live_chat topic once.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM chat_envelopes WHERE topic = 'live_chat'
