WITH rows AS (SELECT DISTINCT * FROM spans WHERE service_name IS NOT NULL),
ranges(time_range, len) AS (VALUES ('15m', 900), ('1h', 3600), ('24h', 86400)),
windows AS (
  SELECT time_range, len, service_name, epoch_us(start_time) // 1000000 // len * len AS w,
         count(*)::DOUBLE AS request_count, count(*) FILTER (is_error)::DOUBLE AS error_count,
         count(*) FILTER (is_error) / count(*) AS error_rate, count(*) / len AS requests_per_second,
         avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
         quantile_cont(duration_ms, 0.5) AS current_latency_p50,
         quantile_cont(duration_ms, 0.95) AS current_latency_p95,
         quantile_cont(duration_ms, 0.99) AS current_latency_p99
  FROM rows, ranges GROUP BY time_range, len, service_name, w),
vals AS (UNPIVOT windows ON request_count, error_count, error_rate, requests_per_second, avg_duration_ms,
  max_duration_ms, current_latency_p50, current_latency_p95, current_latency_p99 INTO NAME metric VALUE value),
breaches AS (
  SELECT r.rule_id, v.service_name, v.w, v.len, r.metric, r.severity, r.comparator, v.value,
         w - len * row_number() OVER (PARTITION BY r.rule_id, v.service_name ORDER BY w) AS run
  FROM vals v JOIN alert_rules r ON r.enabled AND r.time_range = v.time_range AND r.metric = v.metric
   AND (r.service_name IS NULL OR r.service_name = v.service_name)
  WHERE CASE r.comparator WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
        WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold
        WHEN '=' THEN value = threshold WHEN '!=' THEN value <> threshold END),
incidents AS (
  SELECT rule_id, service_name, min(w) AS a, max(w + len) AS b, metric, severity, count(*) AS windows,
         CASE WHEN comparator = '<' THEN min(value) ELSE max(value) END AS worst
  FROM breaches GROUP BY rule_id, service_name, metric, severity, comparator, run),
touched AS (
  SELECT i.rule_id, i.service_name, i.a, count(DISTINCT s.trace_id) AS traces,
         count(DISTINCT p.service_name) FILTER (p.service_name <> i.service_name) AS callers
  FROM incidents i JOIN rows s ON s.service_name = i.service_name
   AND epoch_us(s.start_time) >= i.a * 1000000 AND epoch_us(s.start_time) < i.b * 1000000
  LEFT JOIN rows p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
  GROUP BY ALL),
named AS (
  SELECT i.rule_id, i.service_name, i.a, count(*) AS log_entries
  FROM incidents i JOIN app_logs l ON l.timestamp >= i.a AND l.timestamp < i.b
   AND contains(lower(l.message), lower(i.service_name)) AND contains(lower(l.message), 'error')
  GROUP BY ALL)
SELECT i.rule_id, i.service_name, to_timestamp(i.a) AS started, to_timestamp(i.b) AS ended, i.metric, i.severity,
       i.windows, i.worst, t.traces, t.callers, coalesce(n.log_entries, 0) AS log_entries
FROM incidents i JOIN touched t USING (rule_id, service_name, a) LEFT JOIN named n USING (rule_id, service_name, a)
