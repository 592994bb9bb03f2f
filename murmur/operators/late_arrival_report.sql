-- Per topic partition: records older than some record with a smaller offset, and by how much.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM chat_envelopes WHERE "timestampType" <> -1),
     w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM rec),
     l AS (SELECT *, CASE WHEN "timestamp" < before THEN epoch(before) - epoch("timestamp") END AS late_s FROM w)
SELECT topic, "partition", count(*) AS records, count(late_s) AS late,
       count(*) FILTER (WHERE late_s > 3600) AS late_over_hour, coalesce(max(late_s), 0.0) AS max_lateness_s
FROM l GROUP BY 1, 2
