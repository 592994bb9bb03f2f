-- Per UTC day of non-null messages: count, mean, median, maximum length, blank messages.
WITH m AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, length(message) AS len,
                  regexp_matches(message, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') AS blank
           FROM raw_messages WHERE message IS NOT NULL),
     ranked AS (SELECT day, len, row_number() OVER (PARTITION BY day ORDER BY len) AS pos, count(*) OVER (PARTITION BY day) AS n FROM m)
SELECT m.day, count(*) AS messages, avg(len) AS avg_chars,
       (SELECT CAST(min(len) AS INTEGER) FROM ranked r WHERE r.day = m.day AND 2 * r.pos >= r.n) AS median_chars,
       CAST(max(len) AS INTEGER) AS max_chars, count(*) FILTER (WHERE blank) AS blank
FROM m GROUP BY m.day
