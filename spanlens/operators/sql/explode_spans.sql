-- One row per span_details element with its 1-based position.
SELECT trace_id, trace_start, CAST(pos AS INTEGER) AS pos, sp.service_name AS service_name,
       sp.duration_ms AS duration_ms, sp.is_error AS is_error
FROM (SELECT trace_id, trace_start, UNNEST(span_details) AS sp,
             UNNEST(generate_series(1, len(span_details))) AS pos FROM traces)
