-- source_audit: DuckDB statement of the same result, used to test the Spark job.
WITH
crm_accounts_v AS (SELECT DISTINCT * FROM crm_accounts WHERE valid_to IS NULL OR valid_to > valid_from),
crm_contacts_v AS (SELECT DISTINCT * FROM crm_contacts WHERE valid_to IS NULL OR valid_to > valid_from),
crm_opportunities_v AS (SELECT DISTINCT * FROM crm_opportunities WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT 'reversed' AS finding, 'crm_accounts' AS subject, count(*) AS rows, count(*) FILTER (WHERE valid_to <= valid_from) AS failed FROM (SELECT DISTINCT * FROM crm_accounts)
UNION ALL SELECT 'overlap', 'crm_accounts', count(*), count(*) FILTER (WHERE (
    SELECT count(*) FROM crm_accounts_v b WHERE upper(b.account_id) = upper(a.account_id) AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-01-01')
      AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-01-01')) > 1) FROM crm_accounts_v a
UNION ALL SELECT 'reversed' AS finding, 'crm_contacts' AS subject, count(*) AS rows, count(*) FILTER (WHERE valid_to <= valid_from) AS failed FROM (SELECT DISTINCT * FROM crm_contacts)
UNION ALL SELECT 'overlap', 'crm_contacts', count(*), count(*) FILTER (WHERE (
    SELECT count(*) FROM crm_contacts_v b WHERE upper(b.contact_id) = upper(a.contact_id) AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-01-01')
      AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-01-01')) > 1) FROM crm_contacts_v a
UNION ALL SELECT 'reversed' AS finding, 'crm_opportunities' AS subject, count(*) AS rows, count(*) FILTER (WHERE valid_to <= valid_from) AS failed FROM (SELECT DISTINCT * FROM crm_opportunities)
UNION ALL SELECT 'overlap', 'crm_opportunities', count(*), count(*) FILTER (WHERE (
    SELECT count(*) FROM crm_opportunities_v b WHERE upper(b.opportunity_id) = upper(a.opportunity_id) AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-01-01')
      AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-01-01')) > 1) FROM crm_opportunities_v a
UNION ALL SELECT 'orphan', 'crm_accounts.parent_account_id', count(*), count(*) FILTER (WHERE upper(CAST(parent_account_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(account_id AS VARCHAR)) FROM crm_accounts WHERE account_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM crm_accounts) WHERE parent_account_id IS NOT NULL
UNION ALL SELECT 'orphan', 'crm_contacts.account_id', count(*), count(*) FILTER (WHERE upper(CAST(account_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(account_id AS VARCHAR)) FROM crm_accounts WHERE account_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM crm_contacts) WHERE account_id IS NOT NULL
UNION ALL SELECT 'orphan', 'crm_opportunities.account_id', count(*), count(*) FILTER (WHERE upper(CAST(account_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(account_id AS VARCHAR)) FROM crm_accounts WHERE account_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM crm_opportunities) WHERE account_id IS NOT NULL
UNION ALL SELECT 'orphan', 'event_visits.contact_id', count(*), count(*) FILTER (WHERE upper(CAST(contact_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(contact_id AS VARCHAR)) FROM crm_contacts WHERE contact_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM event_visits) WHERE contact_id IS NOT NULL
UNION ALL SELECT 'orphan', 'mkt_activities.lead_id', count(*), count(*) FILTER (WHERE upper(CAST(lead_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(lead_id AS VARCHAR)) FROM crm_contacts WHERE lead_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM mkt_activities) WHERE lead_id IS NOT NULL
UNION ALL SELECT 'orphan', 'stage_dates.opportunity_id', count(*), count(*) FILTER (WHERE upper(CAST(opportunity_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(opportunity_id AS VARCHAR)) FROM crm_opportunities WHERE opportunity_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM stage_dates) WHERE opportunity_id IS NOT NULL
UNION ALL SELECT 'orphan', 'mkt_attributes.activity_id', count(*), count(*) FILTER (WHERE upper(CAST(activity_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(id AS VARCHAR)) FROM mkt_activities WHERE id IS NOT NULL)) FROM (SELECT DISTINCT * FROM mkt_attributes) WHERE activity_id IS NOT NULL
UNION ALL SELECT 'orphan', 'mkt_activities.activity_type_id', count(*), count(*) FILTER (WHERE upper(CAST(activity_type_id AS VARCHAR)) NOT IN
    (SELECT upper(CAST(activity_type_id AS VARCHAR)) FROM activity_types WHERE activity_type_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM mkt_activities) WHERE activity_type_id IS NOT NULL
UNION ALL SELECT 'orphan', 'crm_activities.regarding_id', count(*), count(*) FILTER (WHERE id_type || upper(regarding_id) NOT IN (
    SELECT 'account' || upper(account_id) FROM crm_accounts UNION SELECT 'contact' || upper(contact_id) FROM crm_contacts
    UNION SELECT 'opportunity' || upper(opportunity_id) FROM crm_opportunities))
  FROM (SELECT DISTINCT * FROM crm_activities) WHERE regarding_id IS NOT NULL AND id_type IN ('account', 'contact', 'opportunity')
