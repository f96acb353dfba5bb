-- Distinct caller and callee names.
SELECT source_service AS service_name FROM service_calls
UNION
SELECT target_service FROM service_calls
