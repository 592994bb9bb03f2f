-- Chat events flattened to the published record.
SELECT message_id, channel.name AS channel, content AS message FROM chat_events
