-- Current-window snapshot of service '{service}' at {as_of} over {seconds} seconds.
WITH rows AS (
  SELECT sp.service_name, sp.duration_ms, sp.is_error
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces)
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND AND sp.service_name = '{service}'
)
SELECT quantile_cont(duration_ms, 0.5) AS latency_p50, quantile_cont(duration_ms, 0.95) AS latency_p95,
       quantile_cont(duration_ms, 0.99) AS latency_p99, avg(duration_ms) AS avg_duration_ms,
       max(duration_ms) AS max_duration_ms,
       CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
       CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(*), 0) AS error_rate,
       count(*) AS request_count,
       CASE WHEN count(*) > 0 THEN count(*) / {seconds}.0 END AS requests_per_second
FROM rows
