-- Feedback statistics per (source, name), one row per distinct assessment_id.
WITH a AS (SELECT DISTINCT * FROM assessments)
SELECT source, name, count(*) AS assessments, count(value) AS with_value, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM a GROUP BY source, name
