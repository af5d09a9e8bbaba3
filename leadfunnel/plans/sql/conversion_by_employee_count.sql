-- conversion_by_employee_count: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}}
SELECT number_of_employees, CASE WHEN number_of_employees > 0 THEN ln(number_of_employees) END AS log_employees,
       count(*) AS rows, sum(qo) AS converted, avg(qo) AS rate
FROM prof0 GROUP BY number_of_employees
