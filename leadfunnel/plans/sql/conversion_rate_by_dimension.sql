-- conversion_rate_by_dimension: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
SELECT 'territory' AS dimension, CAST(territory AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY territory
UNION ALL
SELECT 'classification' AS dimension, CAST(classification AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY classification
UNION ALL
SELECT 'presence' AS dimension, CAST(presence AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY presence
UNION ALL
SELECT 'erp' AS dimension, CAST(erp AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY erp
UNION ALL
SELECT 'lead_source' AS dimension, CAST(lead_source AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY lead_source
UNION ALL
SELECT 'industry' AS dimension, CAST(industry AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY industry
UNION ALL
SELECT 'department' AS dimension, CAST(department AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY department
UNION ALL
SELECT 'seniority' AS dimension, CAST(seniority AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY seniority
UNION ALL
SELECT 'employees_bucket' AS dimension, CAST(employees_bucket AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY employees_bucket
UNION ALL
SELECT 'revenue_bn' AS dimension, CAST(revenue_bn AS VARCHAR) AS level, count(*) AS rows, avg(qo) AS rate FROM prof GROUP BY revenue_bn
