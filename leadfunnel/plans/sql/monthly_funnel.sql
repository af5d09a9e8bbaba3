-- monthly_funnel: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
entry AS (
  SELECT CAST(date_trunc('month', s.psl_date) AS DATE) AS month, s.psl_date, s.sal_date, s.qo_date, s.deal_date
  FROM eligible e JOIN stage_dates s ON s.opportunity_id = e.opportunity_id
  WHERE s.psl_date > TIMESTAMP '2018-10-31 23:59:59'
),
long AS (
  SELECT month, 'psl' AS stage, psl_date, psl_date AS t FROM entry
  UNION ALL SELECT month, 'sal', psl_date, sal_date FROM entry
  UNION ALL SELECT month, 'qo', psl_date, qo_date FROM entry
  UNION ALL SELECT month, 'deal', psl_date, deal_date FROM entry
)
SELECT month, stage, count(*) AS entered, count(t) AS reached, count(t) / count(*) AS rate,
  median(date_diff('microsecond', psl_date, t) / 86400000000.0) AS median_days
FROM long GROUP BY month, stage
