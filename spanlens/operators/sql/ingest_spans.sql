-- Distinct good span rows with their UTC start date.
SELECT DISTINCT *, CAST(timezone('UTC', start_time) AS DATE) AS start_date
FROM spans
WHERE NOT regexp_matches(coalesce(trace_id, ''), '^\s*$')
  AND NOT regexp_matches(coalesce(span_id, ''), '^\s*$')
  AND service_name IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms >= 0
