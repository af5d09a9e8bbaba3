-- pivot_activity_attributes: DuckDB statement of the same result, used to test the Spark job.
WITH
{{attributes}}
SELECT * FROM attrs
