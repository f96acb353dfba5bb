-- Records and their feedback per model and release tag.
WITH r AS (SELECT trace_id, status, execution_time_ms, tags['model'] AS model, tags['release'] AS release FROM trace_records),
a AS (SELECT assessment_id, any_value(trace_id) AS trace_id, any_value(name) AS name, any_value(value) AS value
      FROM assessments GROUP BY assessment_id),
runs AS (SELECT model, release, count(*) AS records, count(*) FILTER (status = 'ERROR') AS failed,
                quantile_cont(execution_time_ms, 0.5) AS run_ms_p50, quantile_cont(execution_time_ms, 0.95) AS run_ms_p95
         FROM r GROUP BY 1, 2),
judged AS (SELECT model, release, count(DISTINCT trace_id) AS judged, avg(value) FILTER (name = 'user_rating') AS user_rating,
                  avg(value) FILTER (name = 'thumbs_up') AS thumbs_up, avg(value) FILTER (name = 'relevance') AS relevance,
                  avg(value) FILTER (name = 'correctness') AS correctness
           FROM a JOIN r USING (trace_id) GROUP BY 1, 2)
SELECT runs.*, coalesce(judged, 0) AS judged, user_rating, thumbs_up, relevance, correctness
FROM runs LEFT JOIN judged ON runs.model IS NOT DISTINCT FROM judged.model AND runs.release IS NOT DISTINCT FROM judged.release
