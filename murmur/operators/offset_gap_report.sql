-- Holes in each partition's distinct offsets.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM chat_envelopes),
     p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev AS after_offset, "offset" AS next_offset, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
