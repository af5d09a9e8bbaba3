-- revenue_density: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
, v AS (SELECT qo, ln(annual_revenue_usd) AS x FROM prof0 WHERE annual_revenue_usd > 0),
st AS (SELECT qo, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx,
              (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34 AS sp FROM v GROUP BY qo),
bw AS (SELECT *, 0.9 * (CASE WHEN least(sd, sp) > 0 THEN least(sd, sp) ELSE greatest(sd, sp) END) * pow(n, -0.2) AS h FROM st),
grid AS (SELECT qo, n, h, mn - 3 * h + i * (mx - mn + 6 * h) / 511 AS point FROM bw, (SELECT unnest(generate_series(0, 511)) AS i) WHERE n >= 2 AND h > 0)
SELECT g.qo, g.point, sum(exp(-0.5 * ((g.point - v.x) / g.h) * ((g.point - v.x) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN v ON v.qo = g.qo GROUP BY g.qo, g.point, g.n, g.h
