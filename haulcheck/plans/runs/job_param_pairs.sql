-- One row per distinct request and parameter, secrets masked.
WITH r AS (SELECT DISTINCT submission_id, requested_at, notebook_params AS p FROM job_requests),
e AS (SELECT submission_id, requested_at, unnest(map_keys(p)) AS k, unnest(map_values(p)) AS v FROM r)
SELECT submission_id, requested_at, k AS param_key,
       CASE WHEN lower(k) LIKE '%password%' AND v IS NOT NULL THEN '***' ELSE v END AS param_value
FROM e
