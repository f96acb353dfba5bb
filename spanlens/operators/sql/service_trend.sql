-- Minute trend of service '{service}' at {as_of} over {seconds} seconds.
WITH rows AS (
  SELECT trace_start, sp.service_name, sp.duration_ms, sp.is_error
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces)
  WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND AND sp.service_name = '{service}'
)
SELECT time_bucket(INTERVAL 1 MINUTE, trace_start) AS "timestamp",
       quantile_cont(duration_ms, 0.95) AS latency_p95, avg(duration_ms) AS avg_duration_ms,
       CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS error_count, count(*) AS request_count
FROM rows GROUP BY 1
