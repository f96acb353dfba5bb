-- Services, stored span count and detail length per trace.
SELECT trace_id, CAST(len(services_involved) AS INTEGER) AS service_count, span_count,
       CAST(len(span_details) AS INTEGER) AS detail_count
FROM traces
