-- Time per service of the trace with the smallest id.
WITH x AS (SELECT min(trace_id) AS id FROM traces),
h AS (SELECT t.trace_id, t.trace_start FROM traces t, x WHERE t.trace_id = x.id),
s AS (SELECT DISTINCT sp.* FROM spans sp, x WHERE sp.trace_id = x.id),
per AS (SELECT trace_id, service_name, sum(duration_ms) AS total_duration_ms FROM s GROUP BY trace_id, service_name)
SELECT h.trace_id, h.trace_start, per.service_name, per.total_duration_ms
FROM h LEFT JOIN per ON h.trace_id = per.trace_id
