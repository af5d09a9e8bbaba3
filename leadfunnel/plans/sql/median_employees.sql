-- median_employees: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
SELECT count(number_of_employees) AS n, quantile_cont(number_of_employees, 0.5) AS median FROM prof0
