-- new_cohort_features: DuckDB statement of the same result, used to test the Spark job.
WITH
opp_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to) FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_opportunities WHERE valid_to IS NULL)
  ) WHERE rn = 1
),
con_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to, account_id), upper(account_id) AS account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_contacts WHERE valid_to IS NULL)
  ) WHERE rn = 1
),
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
  WHERE o.created_on > TIMESTAMP '2021-03-31 23:59:59' AND c.deleted_on IS NULL AND c.status_code = 1
),
{{events}},
rc AS (
  SELECT lead_id, opportunity_id,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '3days') AS pos_3days,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '7days') AS pos_7days,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '30days') AS pos_30days,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '30daysplus') AS pos_30daysplus,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '3days') AS neg_3days,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '7days') AS neg_7days,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '30days') AS neg_30days,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '30daysplus') AS neg_30daysplus
  FROM enriched2 GROUP BY lead_id, opportunity_id
),
recency_features AS (
  SELECT p.lead_id, p.opportunity_id, rc.pos_3days, rc.pos_7days, rc.pos_30days, rc.pos_30daysplus, rc.neg_3days, rc.neg_7days, rc.neg_30days, rc.neg_30daysplus, p.qo
  FROM (SELECT DISTINCT lead_id, opportunity_id, qo FROM spine WHERE lead_id IS NOT NULL) p
  LEFT JOIN rc ON rc.lead_id = p.lead_id AND rc.opportunity_id = p.opportunity_id
)
SELECT * FROM recency_features
