-- Per (service, minute) counts, duration sum and max, and exact percentiles.
WITH rows AS (
  SELECT trace_start, sp.service_name, sp.duration_ms, sp.is_error
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces WHERE trace_start IS NOT NULL)
)
SELECT service_name, time_bucket(INTERVAL 1 MINUTE, trace_start) AS minute, count(*) AS request_count,
       CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
       count(duration_ms) AS duration_count, sum(duration_ms) AS duration_sum, max(duration_ms) AS duration_max,
       quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95,
       quantile_cont(duration_ms, 0.99) AS p99
FROM rows GROUP BY 1, 2
