-- revenue_bucket_to_max: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
, m AS (SELECT floor(max(annual_revenue_usd) / 5e9) * 5e9 AS top FROM prof0)
SELECT p.opportunity_id, p.contact_id, p.annual_revenue_usd,
  CASE WHEN p.annual_revenue_usd >= 0 AND p.annual_revenue_usd < m.top
       THEN CAST(CAST(floor(p.annual_revenue_usd / 5e9) * 5 AS BIGINT) AS VARCHAR) END AS bucket
FROM prof0 p, m
