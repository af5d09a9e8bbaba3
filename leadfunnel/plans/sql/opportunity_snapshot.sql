-- opportunity_snapshot: DuckDB statement of the same result, used to test the Spark job.
WITH
opp_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to) FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_opportunities WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
)
SELECT opportunity_id, account_id, state, sales_process, creation_source, primary_bu, process_stage, created_on, deleted_on FROM opp_v
