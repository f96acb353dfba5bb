-- Rows of the span table.
SELECT count(*) AS row_count FROM spans
