-- Metrics of the chosen services side by side; names without a health row give nulls.
WITH health AS (
WITH rows AS (
  SELECT trace_start, sp.service_name, sp.duration_ms, sp.is_error
  FROM (SELECT trace_start, UNNEST(span_details) AS sp FROM traces WHERE trace_start IS NOT NULL)
),
cur AS (SELECT * FROM rows WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND),
base AS (SELECT * FROM rows WHERE trace_start >= TIMESTAMPTZ '{as_of}' - 2 * INTERVAL {seconds} SECOND
                              AND trace_start < TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND),
c AS (
  SELECT service_name,
         quantile_cont(duration_ms, 0.5) AS current_latency_p50,
         quantile_cont(duration_ms, 0.95) AS current_latency_p95,
         quantile_cont(duration_ms, 0.99) AS current_latency_p99,
         avg(duration_ms) AS avg_duration_ms,
         max(duration_ms) AS max_duration_ms,
         CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
         count(*) AS request_count
  FROM cur GROUP BY service_name
),
b AS (
  SELECT service_name, quantile_cont(duration_ms, 0.5) AS p50, count(*) AS n
  FROM base GROUP BY service_name
)
SELECT c.service_name, current_latency_p50, current_latency_p95, current_latency_p99,
       avg_duration_ms, max_duration_ms, error_count, request_count,
       CAST(error_count AS DOUBLE) / request_count AS error_rate,
       request_count / {seconds}.0 AS requests_per_second,
       CASE WHEN current_latency_p50 > b.p50 THEN 'critical'
            WHEN request_count > b.n THEN 'warning'
            ELSE 'healthy' END AS health_status
FROM c LEFT JOIN b ON c.service_name = b.service_name
), wanted(service_name) AS (VALUES {compare_sql}),
long AS (
  UNPIVOT (SELECT service_name,
                  CAST(current_latency_p50 AS DOUBLE) AS current_latency_p50,
                  CAST(current_latency_p95 AS DOUBLE) AS current_latency_p95,
                  CAST(current_latency_p99 AS DOUBLE) AS current_latency_p99,
                  CAST(avg_duration_ms AS DOUBLE) AS avg_duration_ms,
                  CAST(max_duration_ms AS DOUBLE) AS max_duration_ms,
                  CAST(error_rate AS DOUBLE) AS error_rate,
                  CAST(requests_per_second AS DOUBLE) AS requests_per_second,
                  CAST(request_count AS DOUBLE) AS request_count,
                  CAST(error_count AS DOUBLE) AS error_count
           FROM health)
  ON COLUMNS(* EXCLUDE (service_name)) INTO NAME metric VALUE value
), metrics(metric) AS (VALUES ('current_latency_p50'), ('current_latency_p95'), ('current_latency_p99'),
  ('avg_duration_ms'), ('max_duration_ms'), ('error_rate'), ('requests_per_second'), ('request_count'),
  ('error_count'))
SELECT w.service_name, m.metric, l.value
FROM wanted w CROSS JOIN metrics m
LEFT JOIN long l ON l.service_name = w.service_name AND l.metric = m.metric
