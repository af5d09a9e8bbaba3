-- build_spine: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT account_id, opportunity_id, contact_id, lead_id, psl_date, qo_date, qo FROM spine
