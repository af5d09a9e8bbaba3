-- bucket_audit: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
SELECT 'revenue_bn' AS bucket_kind, revenue_bn AS bucket, min(annual_revenue_usd) AS min_value, max(annual_revenue_usd) AS max_value, count(DISTINCT contact_id) AS contacts FROM prof0 GROUP BY revenue_bn
UNION ALL
SELECT 'employees_bucket', employees_bucket, CAST(min(number_of_employees) AS DOUBLE), CAST(max(number_of_employees) AS DOUBLE), count(DISTINCT contact_id) FROM prof0 GROUP BY employees_bucket
