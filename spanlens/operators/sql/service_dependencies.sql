-- Inbound and outbound edge rows of '{service}' with one-hour neighbour health at {as_of}.
WITH rows AS (
  SELECT trace_start, sp.service_name, sp.duration_ms
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces)
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL 7200 SECOND
), c AS (
  SELECT service_name, quantile_cont(duration_ms, 0.5) AS p50, count(*) AS n FROM rows
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL 3600 SECOND GROUP BY service_name
), b AS (
  SELECT service_name, quantile_cont(duration_ms, 0.5) AS p50, count(*) AS n FROM rows
  WHERE trace_start < TIMESTAMPTZ '{as_of}' - INTERVAL 3600 SECOND GROUP BY service_name
), h AS (
  SELECT c.service_name, CASE WHEN c.p50 > b.p50 THEN 'critical' WHEN c.n > b.n THEN 'warning'
                              ELSE 'healthy' END AS health_status
  FROM c LEFT JOIN b ON c.service_name = b.service_name
)
SELECT 'inbound' AS direction, e.source_service AS service_name, e.call_count,
       coalesce(h.health_status, 'unknown') AS health_status
FROM service_calls e LEFT JOIN h ON e.source_service = h.service_name WHERE e.target_service = '{service}'
UNION ALL
SELECT 'outbound', e.target_service, e.call_count, coalesce(h.health_status, 'unknown')
FROM service_calls e LEFT JOIN h ON e.target_service = h.service_name WHERE e.source_service = '{service}'
