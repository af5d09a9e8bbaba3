-- activity_density_by_source: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}},
totals AS (SELECT lead_id, opportunity_id, count(*) AS n FROM enriched2 GROUP BY ALL),
v AS (
  SELECT s.account_id, o.validated_creation_source AS source, s.qo, avg(t.n) AS x
  FROM spine s JOIN totals t ON t.lead_id = s.lead_id AND t.opportunity_id = s.opportunity_id
  JOIN opp_v o ON o.opportunity_id = s.opportunity_id
  GROUP BY ALL
),
st AS (SELECT source, qo, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx,
              (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34 AS sp FROM v GROUP BY source, qo),
bw AS (SELECT *, 0.9 * (CASE WHEN least(sd, sp) > 0 THEN least(sd, sp) ELSE greatest(sd, sp) END) * pow(n, -0.2) AS h FROM st),
grid AS (SELECT source, qo, n, h, i + 1 AS position, mn - 3 * h + i * (mx - mn + 6 * h) / 511 AS point
         FROM bw, (SELECT unnest(generate_series(0, 511)) AS i) WHERE n >= 2 AND h > 0)
SELECT g.source, g.qo, g.position, g.n, g.point,
  sum(exp(-0.5 * ((g.point - v.x) / g.h) * ((g.point - v.x) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN v ON v.qo = g.qo AND v.source IS NOT DISTINCT FROM g.source
GROUP BY g.source, g.qo, g.position, g.n, g.point, g.h
