-- Points of the hourly health history up to {cutoff} that spans ingested later change.
WITH once AS (SELECT DISTINCT * FROM spans),
known AS (
  SELECT 'old' AS version, * FROM once WHERE ingested_at <= TIMESTAMPTZ '{cutoff}'
  UNION ALL SELECT 'new', * FROM once
),
rows AS (
  SELECT version, service_name, duration_ms, is_error, min(start_time) OVER (PARTITION BY version, trace_id) AS begun
  FROM known
),
points AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '{timeline_start}',
                                least(TIMESTAMPTZ '{timeline_end}', TIMESTAMPTZ '{cutoff}'),
                                INTERVAL {timeline_step} SECOND)) AS as_of
),
cur AS (
  SELECT version, as_of, service_name, count(*) AS n, quantile_cont(duration_ms, 0.5) AS p50,
         CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS errors
  FROM rows JOIN points ON begun >= as_of - INTERVAL 1 HOUR AND begun < as_of GROUP BY ALL
),
base AS (
  SELECT version, as_of, service_name, count(*) AS n, quantile_cont(duration_ms, 0.5) AS p50
  FROM rows JOIN points ON begun >= as_of - INTERVAL 2 HOUR AND begun < as_of - INTERVAL 1 HOUR GROUP BY ALL
),
health AS (
  SELECT cur.version, cur.as_of, cur.service_name, cur.n, errors,
         CASE WHEN cur.p50 > base.p50 THEN 'critical' WHEN cur.n > base.n THEN 'warning' ELSE 'healthy' END AS status
  FROM cur LEFT JOIN base USING (version, as_of, service_name)
)
SELECT k.as_of, k.service_name, o.n AS old_request_count, w.n AS new_request_count, o.errors AS old_error_count,
       w.errors AS new_error_count, o.status AS old_health_status, w.status AS new_health_status
FROM (SELECT as_of, service_name FROM health GROUP BY ALL) k
LEFT JOIN (SELECT as_of AS a, service_name AS s, * FROM health WHERE version = 'old') o
  ON o.a = k.as_of AND o.s IS NOT DISTINCT FROM k.service_name
LEFT JOIN (SELECT as_of AS a, service_name AS s, * FROM health WHERE version = 'new') w
  ON w.a = k.as_of AND w.s IS NOT DISTINCT FROM k.service_name
WHERE o.n IS DISTINCT FROM w.n OR o.errors IS DISTINCT FROM w.errors OR o.status IS DISTINCT FROM w.status
