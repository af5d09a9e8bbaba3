-- marketing_reach: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
, reached AS (
  SELECT 'lead' AS entity, CAST(lead_id AS VARCHAR) AS key, CAST(date_trunc('month', activity_date) AS DATE) AS m
  FROM ev WHERE lead_id IS NOT NULL AND activity_date IS NOT NULL
  UNION SELECT 'account', c.account_id, CAST(date_trunc('month', e.activity_date) AS DATE)
  FROM ev e JOIN con_v c ON c.lead_id = e.lead_id WHERE c.account_id IS NOT NULL AND e.activity_date IS NOT NULL
),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM reached),
firsts AS (SELECT entity, key, min(m) AS first FROM reached GROUP BY ALL)
SELECT e.entity, mo.month,
  count(DISTINCT r.key) FILTER (WHERE r.m = mo.month) AS in_month,
  count(DISTINCT r.key) FILTER (WHERE r.m > mo.month - INTERVAL 12 MONTH AND r.m <= mo.month) AS in_year,
  count(DISTINCT r.key) FILTER (WHERE r.m <= mo.month) AS ever,
  count(DISTINCT r.key) FILTER (WHERE f.first = mo.month) AS first_time
FROM months mo CROSS JOIN (VALUES ('lead'), ('account')) e(entity)
LEFT JOIN reached r ON r.entity = e.entity LEFT JOIN firsts f ON f.entity = r.entity AND f.key = r.key
GROUP BY ALL
