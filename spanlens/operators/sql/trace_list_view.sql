-- Display rows of the 100 latest traces from {as_of} minus {seconds} seconds on.
WITH recent AS (
  SELECT * FROM traces WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND
  ORDER BY trace_start DESC, trace_id ASC LIMIT 100
)
SELECT trace_id, substr(trace_id, 1, 16) || '...' AS trace_id_short, trace_start,
       services_involved[1:5] AS shown_services,
       CAST(CASE WHEN services_involved IS NULL THEN 0 ELSE greatest(len(services_involved) - 5, 0) END AS INTEGER)
         AS hidden_count,
       total_trace_duration_ms AS total_duration_ms, span_count
FROM recent
