-- Edge widths scaled from call counts against the largest count.
WITH m AS (SELECT CASE WHEN coalesce(max(call_count), 0) = 0 THEN 1 ELSE max(call_count) END AS m FROM service_calls)
SELECT source_service, target_service, call_count, 1 + 7 * call_count / CAST(m AS DOUBLE) AS width
FROM service_calls, m
