-- Per (service, minute) summaries of all spans, each counted at the start of its trace.
WITH once AS (SELECT DISTINCT * FROM spans),
rows AS (
  SELECT service_name, duration_ms, is_error,
         time_bucket(INTERVAL 1 MINUTE, min(start_time) OVER (PARTITION BY trace_id)) AS minute
  FROM once
)
SELECT service_name, minute, count(*) AS request_count,
       CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
       count(duration_ms) AS duration_count, sum(duration_ms) AS duration_sum, max(duration_ms) AS duration_max,
       quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95,
       quantile_cont(duration_ms, 0.99) AS p99
FROM rows GROUP BY 1, 2
