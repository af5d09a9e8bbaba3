-- opportunity_conversion_rate: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT (SELECT avg(qo) FROM spine) AS row_rate, (SELECT avg(r) FROM (SELECT avg(qo) AS r FROM spine GROUP BY opportunity_id)) AS opportunity_rate
