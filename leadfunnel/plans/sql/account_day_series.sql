-- account_day_series: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
, d AS (
  SELECT account_id, psl_date AS t FROM spine UNION ALL SELECT account_id, qo_date FROM spine
  UNION ALL SELECT o.account_id, e.activity_date FROM enriched2 e JOIN (SELECT DISTINCT opportunity_id, account_id FROM spine) o USING (opportunity_id)),
b AS (SELECT account_id, min(CAST(t AS DATE)) AS lo, max(CAST(t AS DATE)) AS hi FROM d WHERE t IS NOT NULL GROUP BY account_id)
SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b
