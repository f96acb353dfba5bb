-- Feedback per (experiment, name) over assessments whose record exists.
WITH a AS (SELECT DISTINCT * FROM assessments)
SELECT r.experiment_id, a.name, count(*) AS assessments, count(DISTINCT a.trace_id) AS records,
       avg(a.value) AS mean_value
FROM a JOIN trace_records r ON a.trace_id = r.trace_id
GROUP BY r.experiment_id, a.name
