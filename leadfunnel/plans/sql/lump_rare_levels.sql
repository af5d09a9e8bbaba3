-- lump_rare_levels: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
SELECT opportunity_id, contact_id, erp, lead_source, industry FROM prof
