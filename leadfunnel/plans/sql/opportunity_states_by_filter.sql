-- opportunity_states_by_filter: DuckDB statement of the same result, used to test the Spark job.
-- Written the direct way: cohort opportunities left-joined with every contact of their account.
WITH
{{versions}},
eligible AS (
  SELECT opportunity_id, account_id, state FROM opp_v
  WHERE deleted_on IS NULL AND primary_bu = 200000
    AND (process_stage IS NULL OR process_stage <> 100000010)
    AND sales_process <> 'Existing Customer'
    AND (creation_source IS NULL OR creation_source <> 'Automatic re-engagement')
),
cohort AS (
  SELECT upper(o.account_id) AS account_id, o.opportunity_id, o.state
  FROM eligible o LEFT JOIN stage_dates s ON s.opportunity_id = o.opportunity_id
  WHERE s.psl_date > TIMESTAMP '2018-10-31 23:59:59'
),
merged AS (
  SELECT o.opportunity_id, o.state, c.deleted_on AS contact_deleted_on, c.status_code AS contact_status
  FROM cohort o LEFT JOIN con_v c ON c.account_id = o.account_id
)
SELECT state, 'none' AS filter, count(DISTINCT opportunity_id) AS opportunities FROM merged GROUP BY state
UNION ALL
SELECT state, 'contact_not_deleted', count(DISTINCT opportunity_id) FILTER (WHERE contact_deleted_on IS NULL)
FROM merged GROUP BY state
UNION ALL
SELECT state, 'contact_active', count(DISTINCT opportunity_id) FILTER (WHERE contact_status = 1) FROM merged GROUP BY state
UNION ALL
SELECT state, 'contact_not_deleted_and_active',
       count(DISTINCT opportunity_id) FILTER (WHERE contact_deleted_on IS NULL AND contact_status = 1)
FROM merged GROUP BY state
