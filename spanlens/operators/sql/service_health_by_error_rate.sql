-- Service health judged by current error rate, at {as_of} over {seconds} seconds.
WITH cur AS (
  SELECT sp.service_name, sp.duration_ms, sp.is_error
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces)
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND
), c AS (
  SELECT service_name,
         quantile_cont(duration_ms, 0.5) AS current_latency_p50,
         quantile_cont(duration_ms, 0.95) AS current_latency_p95,
         quantile_cont(duration_ms, 0.99) AS current_latency_p99,
         avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
         CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
         count(*) AS request_count
  FROM cur GROUP BY service_name
)
SELECT *, CAST(error_count AS DOUBLE) / request_count AS error_rate,
       request_count / {seconds}.0 AS requests_per_second,
       CASE WHEN CAST(error_count AS DOUBLE) / request_count > 0.05 THEN 'critical'
            WHEN CAST(error_count AS DOUBLE) / request_count > 0.01 THEN 'warning'
            ELSE 'healthy' END AS health_status
FROM c
