-- Mean of the '{score_name}' score.
WITH a AS (SELECT DISTINCT * FROM assessments WHERE name = '{score_name}')
SELECT '{score_name}' AS metric, avg(value) AS mean, count(value) AS scored FROM a
