-- Pairs of the dependency table beside pairs linked in the spans.
WITH shown AS (
  SELECT source_service, target_service, CAST(sum(call_count) AS BIGINT) AS calls FROM service_calls
  WHERE source_service IS NOT NULL AND target_service IS NOT NULL GROUP BY 1, 2),
s AS (SELECT DISTINCT * FROM spans), p AS (SELECT row_number() OVER () AS rid, * FROM s),
seen AS (
  SELECT a.service_name AS source_service, b.service_name AS target_service, count(*) AS calls
  FROM p a JOIN p b ON a.trace_id = b.trace_id AND b.parent_span_id = a.span_id AND a.rid <> b.rid
  WHERE a.service_name IS NOT NULL AND b.service_name IS NOT NULL GROUP BY 1, 2)
SELECT source_service, target_service, shown.calls AS shown_calls, coalesce(seen.calls, 0) AS seen_calls,
       CASE WHEN shown.source_service IS NULL THEN 'missing' WHEN seen.source_service IS NULL THEN 'unconfirmed'
            ELSE 'complete' END AS status
FROM shown FULL JOIN seen USING (source_service, target_service)
