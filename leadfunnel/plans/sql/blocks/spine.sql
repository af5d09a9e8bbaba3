eligible AS (
  SELECT opportunity_id, account_id, created_on FROM opp_v
  WHERE deleted_on IS NULL AND primary_bu = 200000
    AND (process_stage IS NULL OR process_stage <> 100000010)
    AND sales_process <> 'Existing Customer'
    AND (creation_source IS NULL OR creation_source <> 'Automatic re-engagement')
),
spine AS (
  SELECT upper(o.account_id) AS account_id, o.opportunity_id, c.contact_id, c.lead_id, s.psl_date, s.qo_date,
         CASE WHEN s.qo_date IS NOT NULL THEN 1 ELSE 0 END AS qo,
         c.department, c.seniority, c.contact_erp_system
  FROM eligible o LEFT JOIN stage_dates s ON s.opportunity_id = o.opportunity_id
  JOIN con_v c ON c.account_id = upper(o.account_id)
  WHERE s.psl_date > TIMESTAMP '2018-10-31 23:59:59' AND c.deleted_on IS NULL AND c.status_code = 1
)
