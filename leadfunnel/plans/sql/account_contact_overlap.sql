-- account_contact_overlap: DuckDB statement of the same result, used to test the Spark job.
WITH
con_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to, account_id), upper(account_id) AS account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_contacts WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
),
acc_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_accounts WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
),
a AS (SELECT DISTINCT upper(account_id) AS k FROM acc_v WHERE account_id IS NOT NULL),
c AS (SELECT DISTINCT account_id AS k FROM con_v WHERE account_id IS NOT NULL),
parts AS (
  SELECT 'left_only' AS part, count(*) AS n FROM a WHERE k NOT IN (SELECT k FROM c)
  UNION ALL SELECT 'matched', count(*) FROM a WHERE k IN (SELECT k FROM c)
  UNION ALL SELECT 'right_only', count(*) FROM c WHERE k NOT IN (SELECT k FROM a))
SELECT part, n, CAST(n AS DOUBLE) / (SELECT sum(n) FROM parts) AS share FROM parts
