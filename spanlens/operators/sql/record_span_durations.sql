-- Duration in ms of every step of every recorded trace.
SELECT trace_id, CAST(pos AS INTEGER) AS pos, s.name AS name, s.span_type AS span_type,
       CAST(s.end_time_ns - s.start_time_ns AS DOUBLE) / 1000000.0 AS duration_ms
FROM (SELECT trace_id, UNNEST(spans) AS s, UNNEST(generate_series(1, len(spans))) AS pos FROM trace_records)
