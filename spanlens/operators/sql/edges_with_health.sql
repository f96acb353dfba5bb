-- Each edge row with the error-rate health of both endpoints at {as_of} over {seconds} seconds.
WITH c AS (
  SELECT sp.service_name, count(*) AS n, sum(CASE WHEN sp.is_error THEN 1 ELSE 0 END) AS e
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces)
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND
  GROUP BY sp.service_name
), h AS (
  SELECT service_name, CASE WHEN CAST(e AS DOUBLE) / n > 0.05 THEN 'critical'
                            WHEN CAST(e AS DOUBLE) / n > 0.01 THEN 'warning' ELSE 'healthy' END AS health_status
  FROM c
)
SELECT e.source_service, e.target_service, e.call_count, s.health_status AS source_health,
       t.health_status AS target_health
FROM service_calls e LEFT JOIN h s ON e.source_service = s.service_name
LEFT JOIN h t ON e.target_service = t.service_name
