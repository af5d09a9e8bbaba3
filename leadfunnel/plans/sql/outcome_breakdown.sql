-- outcome_breakdown: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
SELECT 'territory' AS dimension, CAST(territory AS VARCHAR) AS level, qo, count(DISTINCT opportunity_id) AS opportunities FROM prof GROUP BY territory, qo
UNION ALL
SELECT 'classification' AS dimension, CAST(classification AS VARCHAR) AS level, qo, count(DISTINCT opportunity_id) AS opportunities FROM prof GROUP BY classification, qo
UNION ALL
SELECT 'presence' AS dimension, CAST(presence AS VARCHAR) AS level, qo, count(DISTINCT opportunity_id) AS opportunities FROM prof GROUP BY presence, qo
UNION ALL
SELECT 'erp' AS dimension, CAST(erp AS VARCHAR) AS level, qo, count(DISTINCT opportunity_id) AS opportunities FROM prof GROUP BY erp, qo
UNION ALL
SELECT 'lead_source' AS dimension, CAST(lead_source AS VARCHAR) AS level, qo, count(DISTINCT opportunity_id) AS opportunities FROM prof GROUP BY lead_source, qo
UNION ALL
SELECT 'employees_bucket' AS dimension, CAST(employees_bucket AS VARCHAR) AS level, qo, count(DISTINCT opportunity_id) AS opportunities FROM prof GROUP BY employees_bucket, qo
