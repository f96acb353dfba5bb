-- Distinct service names of the 100 latest traces from {as_of} minus {seconds} seconds on.
WITH recent AS (
  SELECT * FROM traces WHERE trace_start >= TIMESTAMPTZ '{as_of}' - INTERVAL {seconds} SECOND
  ORDER BY trace_start DESC, trace_id ASC LIMIT 100
)
SELECT DISTINCT s AS service_name FROM (SELECT UNNEST(services_involved) AS s FROM recent) WHERE s IS NOT NULL
