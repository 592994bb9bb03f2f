-- Per topic partition: distinct records, rows, offset range, payload bytes, null values, time range.
WITH rec AS (SELECT topic, "partition", "offset", count(*) AS copies, max(coalesce(octet_length(value), 0)) AS bytes,
                    max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS is_null, min("timestamp") AS t0, max("timestamp") AS t1
             FROM chat_envelopes GROUP BY 1, 2, 3)
SELECT topic, "partition", count(*) AS records, CAST(sum(copies) AS BIGINT) AS rows, min("offset") AS min_offset,
       max("offset") AS max_offset, CAST(sum(bytes) AS BIGINT) AS payload_bytes, CAST(sum(is_null) AS BIGINT) AS null_values,
       min(t0) AS min_time, max(t1) AS max_time
FROM rec GROUP BY 1, 2
