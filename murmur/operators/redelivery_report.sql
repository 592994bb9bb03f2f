-- Records delivered more than once and whether the copies differ.
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT {'k': coalesce(hex(key), '<null>'), 'v': coalesce(hex(value), '<null>'),
                       't': coalesce(CAST("timestamp" AS VARCHAR), '<null>'), 'y': coalesce(CAST("timestampType" AS VARCHAR), '<null>')}) > 1 AS conflicting
FROM chat_envelopes GROUP BY 1, 2, 3 HAVING count(*) > 1
