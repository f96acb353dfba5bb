-- Log rows containing '{log_query}' (case-insensitive), formatted as lines.
WITH kept AS (
  SELECT * FROM app_logs
  WHERE '{log_query}' = '' OR contains(lower(coalesce(message, '')), lower('{log_query}'))
), f AS (
  SELECT *,
    CASE WHEN coalesce("timestamp", 0) = 0 THEN '        '
         ELSE strftime(make_timestamp("timestamp" * 1000000), '%H:%M:%S') END AS time_text,
    CASE WHEN coalesce(source, 'UNKNOWN') IN ('APP', 'SYSTEM') THEN source
         ELSE rpad(left(coalesce(source, 'UNKNOWN'), 6), 6, ' ') END AS source_label
  FROM kept
)
SELECT "timestamp", source, message, time_text, source_label,
       '[' || time_text || '] ' || source_label || ': ' || coalesce(message, '') AS line
FROM f
