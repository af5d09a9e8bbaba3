-- opportunity_sequence: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT account_id, opportunity_id, psl_date, CAST(row_number() OVER (PARTITION BY account_id ORDER BY psl_date, opportunity_id) AS INTEGER) AS seq FROM (SELECT DISTINCT account_id, opportunity_id, psl_date FROM spine)
