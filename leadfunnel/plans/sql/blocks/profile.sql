acc_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_accounts WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
),
prof0 AS (
  SELECT s.account_id, s.opportunity_id, s.contact_id, s.lead_id, s.qo, s.qo_date, s.psl_date,
    CASE WHEN a.territory_name = 'Benelx' THEN 'Benelux' ELSE a.territory_name END AS territory,
    coalesce(a.account_classification, 'Unknown') AS classification,
    CASE WHEN a.online_presence IS NULL OR a.online_presence = 'Not known yet' THEN 'Not known yet/missing'
         ELSE a.online_presence END AS presence,
    coalesce(a.erp_system, s.contact_erp_system) AS erp0, a.lead_source AS lead_source0, a.industry AS industry0,
    CASE WHEN a.email_address IS NOT NULL THEN 1 ELSE 0 END AS email_known,
    CASE WHEN a.annual_revenue_usd >= 0 AND a.annual_revenue_usd < 1.2e11
         THEN CAST(CAST(floor(a.annual_revenue_usd / 5e9) * 5 AS BIGINT) AS VARCHAR) END AS revenue_bn,
    CASE WHEN a.number_of_employees >= 0 AND a.number_of_employees < 50 THEN '0'
         WHEN a.number_of_employees >= 50 AND a.number_of_employees < 100 THEN '50'
         WHEN a.number_of_employees >= 100 AND a.number_of_employees < 250 THEN '100'
         WHEN a.number_of_employees >= 250 AND a.number_of_employees < 500 THEN '250'
         WHEN a.number_of_employees >= 500 AND a.number_of_employees < 1000 THEN '500'
         WHEN a.number_of_employees >= 1000 AND a.number_of_employees < 5000 THEN '1000'
         WHEN a.number_of_employees >= 5000 AND a.number_of_employees < 680000 THEN '5000' END AS employees_bucket,
    s.department, s.seniority, a.type_wholesale, a.type_distributor, a.type_retail, a.type_manufacturing,
    a.type_services, a.annual_revenue_usd, a.number_of_employees
  FROM spine s LEFT JOIN acc_v a ON upper(a.account_id) = s.account_id
)
