-- spine_profile: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
SELECT opportunity_id, contact_id, territory, classification, presence, erp, lead_source, industry, email_known, revenue_bn, employees_bucket, department, seniority, type_wholesale, type_distributor, type_retail, type_manufacturing, type_services FROM prof
