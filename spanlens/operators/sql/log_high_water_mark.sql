-- High-water mark and new row count after a tail poll from {tail_last_seen}.
WITH kept AS (
  SELECT * FROM app_logs
  WHERE ({tail_last_seen} = 0 OR coalesce("timestamp", 0) > {tail_last_seen})
    AND ('{tail_query}' = '' OR contains(lower(coalesce(message, '')), lower('{tail_query}')))
)
SELECT CAST(greatest({tail_last_seen}, coalesce(max(CASE WHEN "timestamp" <> 0 THEN "timestamp" END), 0)) AS BIGINT)
         AS high_water_mark,
       count(*) AS new_rows
FROM kept
