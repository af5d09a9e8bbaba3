-- rate_trend: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
SELECT count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM (SELECT ln(annual_revenue_usd) AS x, avg(qo) AS y FROM prof0 WHERE annual_revenue_usd > 0 GROUP BY 1)
