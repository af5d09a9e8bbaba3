-- account_snapshot: DuckDB statement of the same result, used to test the Spark job.
WITH
acc_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_accounts WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
)
SELECT * FROM acc_v
