-- Caller -> callee call counts over pairs of distinct span rows linked by parent_span_id.
WITH s AS (SELECT DISTINCT * FROM spans),
p AS (SELECT row_number() OVER () AS rid, * FROM s)
SELECT a.service_name AS source_service, b.service_name AS target_service, count(*) AS call_count
FROM p a JOIN p b ON a.trace_id = b.trace_id AND b.parent_span_id = a.span_id AND a.rid <> b.rid
WHERE a.service_name IS NOT NULL AND b.service_name IS NOT NULL
GROUP BY 1, 2
