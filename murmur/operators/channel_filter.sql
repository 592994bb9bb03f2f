-- Raw rows of watched channels (trimmed, case-insensitive), as often as they occur.
SELECT r.* FROM raw_messages r
WHERE lower(trim(r.channel)) IN (SELECT lower(trim(channel)) FROM channel_watchlist WHERE lower(trim(channel)) <> '')
