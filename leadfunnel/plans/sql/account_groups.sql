-- account_groups: DuckDB statement of the same result, used to test the Spark job.
WITH RECURSIVE
{{versions}},
{{spine}},
acc_v AS (
  SELECT account_id, upper(account_id) AS node, upper(parent_account_id) AS parent FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_accounts WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
),
links AS (
  SELECT node AS a, parent AS b FROM acc_v WHERE parent IS NOT NULL
  UNION SELECT parent, node FROM acc_v WHERE parent IS NOT NULL
),
reached AS (
  SELECT DISTINCT node, node AS other FROM acc_v
  UNION SELECT r.node, l.b FROM reached r JOIN links l ON l.a = r.other
),
grouped AS (
  SELECT node, min(other) AS group_id FROM reached WHERE other IN (SELECT node FROM acc_v) GROUP BY node
),
sized AS (
  SELECT group_id, count(*) AS accounts FROM acc_v JOIN grouped USING (node) GROUP BY group_id
),
studied AS (
  SELECT group_id, count(DISTINCT opportunity_id) AS opportunities,
         count(DISTINCT opportunity_id) FILTER (WHERE qo = 1) AS converted,
         count(DISTINCT CAST(('0x' || substr(md5('1998:' || node), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7) > 1 AS torn
  FROM grouped JOIN spine ON spine.account_id = grouped.node GROUP BY group_id
)
SELECT account_id, group_id, accounts, coalesce(opportunities, 0) AS opportunities, coalesce(converted, 0) AS converted,
       coalesce(torn, false) AS torn
FROM acc_v JOIN grouped USING (node) JOIN sized USING (group_id) LEFT JOIN studied USING (group_id)
