-- Inbound and outbound edge rows per named service.
WITH ends AS (
  SELECT target_service AS service_name, 1 AS i, 0 AS o FROM service_calls
  UNION ALL SELECT source_service, 0, 1 FROM service_calls
)
SELECT service_name, CAST(sum(i) AS BIGINT) AS inbound_count, CAST(sum(o) AS BIGINT) AS outbound_count
FROM ends WHERE service_name IS NOT NULL GROUP BY service_name
