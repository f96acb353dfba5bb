-- First three steps of each recorded trace.
SELECT trace_id, CAST(pos AS INTEGER) AS pos, s.name AS name, s.span_type AS span_type
FROM (SELECT trace_id, UNNEST(spans) AS s, UNNEST(generate_series(1, len(spans))) AS pos FROM trace_records)
WHERE pos <= 3
