-- Records with tag environment = prod, status OK and execution time above 1000 ms.
SELECT trace_id, experiment_id, status, timestamp_ms, execution_time_ms, tags
FROM trace_records
WHERE coalesce(tags['environment'] = 'prod', false) AND coalesce(status = 'OK', false)
  AND coalesce(execution_time_ms > 1000, false)
