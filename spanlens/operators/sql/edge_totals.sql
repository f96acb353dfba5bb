-- One row per caller-callee pair.
SELECT source_service, target_service, CAST(sum(call_count) AS BIGINT) AS total_calls, count(*) AS snapshots,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM service_calls GROUP BY source_service, target_service
