-- Trimmed texts of at least 40 code points in at least 10 rows across at least 3 channels.
WITH r AS (SELECT channel, "timestamp" AS ts,
                  regexp_replace(message, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text
           FROM raw_messages WHERE channel IS NOT NULL AND message IS NOT NULL)
SELECT text, count(*) AS occurrences, count(DISTINCT channel) AS channels, min(ts) AS first_seen, max(ts) AS last_seen
FROM r WHERE length(text) >= 40 GROUP BY text
HAVING count(*) >= 10 AND count(DISTINCT channel) >= 3
