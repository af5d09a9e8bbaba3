-- missing_rates: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
, ce AS (SELECT c.* FROM (SELECT DISTINCT contact_id FROM spine) s LEFT JOIN con_v c USING (contact_id)),
ae AS (SELECT a.* EXCLUDE (account_id), s.account_id FROM (SELECT DISTINCT account_id FROM spine) s LEFT JOIN acc_v a ON upper(a.account_id) = s.account_id)
SELECT 'contact' AS entity, 'department' AS column_name, count(*) FILTER (WHERE department IS NULL) AS missing, count(*) AS total, CAST(count(*) FILTER (WHERE department IS NULL) AS DOUBLE) / count(*) AS rate FROM ce
UNION ALL
SELECT 'contact' AS entity, 'seniority' AS column_name, count(*) FILTER (WHERE seniority IS NULL) AS missing, count(*) AS total, CAST(count(*) FILTER (WHERE seniority IS NULL) AS DOUBLE) / count(*) AS rate FROM ce
UNION ALL
SELECT 'contact' AS entity, 'contact_erp_system' AS column_name, count(*) FILTER (WHERE contact_erp_system IS NULL) AS missing, count(*) AS total, CAST(count(*) FILTER (WHERE contact_erp_system IS NULL) AS DOUBLE) / count(*) AS rate FROM ce
UNION ALL
SELECT 'contact' AS entity, 'lead_id' AS column_name, count(*) FILTER (WHERE lead_id IS NULL) AS missing, count(*) AS total, CAST(count(*) FILTER (WHERE lead_id IS NULL) AS DOUBLE) / count(*) AS rate FROM ce
UNION ALL
SELECT 'account', 'account_classification', count(*) FILTER (WHERE account_classification IS NULL), count(*), CAST(count(*) FILTER (WHERE account_classification IS NULL) AS DOUBLE) / count(*) FROM ae
UNION ALL
SELECT 'account', 'erp_system', count(*) FILTER (WHERE erp_system IS NULL), count(*), CAST(count(*) FILTER (WHERE erp_system IS NULL) AS DOUBLE) / count(*) FROM ae
UNION ALL
SELECT 'account', 'lead_source', count(*) FILTER (WHERE lead_source IS NULL), count(*), CAST(count(*) FILTER (WHERE lead_source IS NULL) AS DOUBLE) / count(*) FROM ae
UNION ALL
SELECT 'account', 'online_presence', count(*) FILTER (WHERE online_presence IS NULL), count(*), CAST(count(*) FILTER (WHERE online_presence IS NULL) AS DOUBLE) / count(*) FROM ae
UNION ALL
SELECT 'account', 'industry', count(*) FILTER (WHERE industry IS NULL), count(*), CAST(count(*) FILTER (WHERE industry IS NULL) AS DOUBLE) / count(*) FROM ae
UNION ALL
SELECT 'account', 'email_address', count(*) FILTER (WHERE email_address IS NULL), count(*), CAST(count(*) FILTER (WHERE email_address IS NULL) AS DOUBLE) / count(*) FROM ae
UNION ALL
SELECT 'account', 'number_of_employees', count(*) FILTER (WHERE number_of_employees IS NULL), count(*), CAST(count(*) FILTER (WHERE number_of_employees IS NULL) AS DOUBLE) / count(*) FROM ae
UNION ALL
SELECT 'account', 'annual_revenue_usd', count(*) FILTER (WHERE annual_revenue_usd IS NULL), count(*), CAST(count(*) FILTER (WHERE annual_revenue_usd IS NULL) AS DOUBLE) / count(*) FROM ae
