-- Graph nodes with health at {as_of} over {seconds} seconds, and every edge row.
WITH rows AS (
  SELECT trace_start, sp.service_name, sp.duration_ms, sp.is_error
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces)
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - 2 * INTERVAL {seconds} SECOND
), c AS (
  SELECT service_name, quantile_cont(duration_ms, 0.5) AS p50, count(*) AS n,
         sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS e FROM rows
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND GROUP BY service_name
), b AS (
  SELECT service_name, quantile_cont(duration_ms, 0.5) AS p50, count(*) AS n FROM rows
  WHERE trace_start < TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND GROUP BY service_name
), h AS (
  SELECT c.service_name, CAST(c.e AS DOUBLE) / c.n AS error_rate, c.n AS request_count,
         CASE WHEN c.p50 > b.p50 THEN 'critical' WHEN c.n > b.n THEN 'warning' ELSE 'healthy' END AS health_status
  FROM c LEFT JOIN b ON c.service_name = b.service_name
), nodes AS (
  SELECT source_service AS id FROM service_calls UNION SELECT target_service FROM service_calls
)
SELECT 'node' AS row_type, nodes.id, coalesce(h.health_status, 'healthy') AS health,
       coalesce(h.error_rate, 0.0) AS "errorRate", coalesce(h.request_count, 0) AS "requestCount",
       NULL::VARCHAR AS source, NULL::VARCHAR AS target, NULL::BIGINT AS "callCount"
FROM nodes LEFT JOIN h ON nodes.id = h.service_name
UNION ALL
SELECT 'edge', NULL, NULL, NULL, NULL, source_service, target_service, call_count FROM service_calls
