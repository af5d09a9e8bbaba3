-- eligible_opportunities: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT opportunity_id, account_id, created_on FROM eligible
