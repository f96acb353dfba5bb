-- Low user ratings with the rated record's request.
WITH a AS (SELECT DISTINCT * FROM assessments WHERE name = 'user_rating' AND value < 3)
SELECT a.assessment_id, a.trace_id, a.value, a.rationale, r.experiment_id, r.request
FROM a JOIN trace_records r ON a.trace_id = r.trace_id
