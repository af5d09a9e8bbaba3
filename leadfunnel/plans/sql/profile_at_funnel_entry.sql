-- profile_at_funnel_entry: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
acc AS (
  SELECT DISTINCT upper(account_id) AS account_id, territory_name, account_classification, online_presence, erp_system, lead_source,
    industry, number_of_employees, annual_revenue_usd, valid_from, valid_to
  FROM crm_accounts
),
con AS (SELECT DISTINCT contact_id, department, seniority, contact_erp_system, valid_from, valid_to FROM crm_contacts),
acc_then AS (
  SELECT s.opportunity_id, s.contact_id, a.* FROM spine s JOIN acc a
  ON a.account_id = s.account_id AND a.valid_from <= s.psl_date AND (a.valid_to IS NULL OR a.valid_to > s.psl_date)
  QUALIFY row_number() OVER (PARTITION BY s.opportunity_id, s.contact_id ORDER BY a.valid_from DESC) = 1
),
con_then AS (
  SELECT s.opportunity_id, c.* FROM spine s JOIN con c
  ON c.contact_id = s.contact_id AND c.valid_from <= s.psl_date AND (c.valid_to IS NULL OR c.valid_to > s.psl_date)
  QUALIFY row_number() OVER (PARTITION BY s.opportunity_id, s.contact_id ORDER BY c.valid_from DESC) = 1
),
acc_now AS (
  SELECT * FROM acc WHERE valid_from < TIMESTAMP '2021-04-01' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01')
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) = 1
)
SELECT s.opportunity_id, s.contact_id, s.psl_date, a.account_id IS NOT NULL AS account_known, c.contact_id IS NOT NULL AS contact_known,
  a.territory_name, a.account_classification, a.online_presence, a.erp_system, a.lead_source, a.industry, a.number_of_employees,
  a.annual_revenue_usd, c.department, c.seniority, c.contact_erp_system,
  CAST(a.territory_name IS DISTINCT FROM n.territory_name AS INT) + CAST(a.account_classification IS DISTINCT FROM n.account_classification AS INT)
  + CAST(a.online_presence IS DISTINCT FROM n.online_presence AS INT) + CAST(a.erp_system IS DISTINCT FROM n.erp_system AS INT)
  + CAST(a.lead_source IS DISTINCT FROM n.lead_source AS INT) + CAST(a.industry IS DISTINCT FROM n.industry AS INT)
  + CAST(a.number_of_employees IS DISTINCT FROM n.number_of_employees AS INT)
  + CAST(a.annual_revenue_usd IS DISTINCT FROM n.annual_revenue_usd AS INT) + CAST(c.department IS DISTINCT FROM s.department AS INT)
  + CAST(c.seniority IS DISTINCT FROM s.seniority AS INT) + CAST(c.contact_erp_system IS DISTINCT FROM s.contact_erp_system AS INT) AS changed
FROM spine s
LEFT JOIN acc_then a ON a.opportunity_id = s.opportunity_id AND a.contact_id = s.contact_id
LEFT JOIN con_then c ON c.opportunity_id = s.opportunity_id AND c.contact_id = s.contact_id
LEFT JOIN acc_now n ON n.account_id = s.account_id
