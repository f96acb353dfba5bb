-- The 100 latest traces involving '{service}' from {as_of} minus {seconds} seconds on.
SELECT trace_id, trace_start, services_involved, total_trace_duration_ms AS total_duration_ms, span_count
FROM traces
WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND
  AND coalesce(list_contains(services_involved, '{service}'), false)
ORDER BY trace_start DESC, trace_id ASC
LIMIT 100
