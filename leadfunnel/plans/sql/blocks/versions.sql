opp_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to) FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_opportunities WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
),
con_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to, account_id), upper(account_id) AS account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_contacts WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
)
