-- time_to_conversion: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
watched AS (
  SELECT v.validated_creation_source AS source, coalesce(s.qo_date < TIMESTAMP '2021-04-01 00:00:00', false) AS converts,
    greatest(0, CAST(floor(date_diff('microsecond', s.psl_date,
      CASE WHEN s.qo_date < TIMESTAMP '2021-04-01 00:00:00' THEN s.qo_date ELSE TIMESTAMP '2021-04-01 00:00:00' END) / 86400000000.0) AS INTEGER)) AS days
  FROM eligible e JOIN opp_v v ON v.opportunity_id = e.opportunity_id JOIN stage_dates s ON s.opportunity_id = e.opportunity_id
  WHERE s.psl_date > TIMESTAMP '2018-10-31 23:59:59' AND s.psl_date < TIMESTAMP '2021-04-01 00:00:00'
),
steps AS (
  SELECT w.source, w.days, count(*) FILTER (WHERE w.converts) AS converted,
    (SELECT count(*) FROM watched o WHERE o.source IS NOT DISTINCT FROM w.source AND o.days >= w.days) AS at_risk
  FROM watched w GROUP BY w.source, w.days HAVING count(*) FILTER (WHERE w.converts) > 0
)
SELECT source, days, at_risk, converted,
  product(1 - converted / at_risk) OVER (PARTITION BY source ORDER BY days) AS unconverted
FROM steps
