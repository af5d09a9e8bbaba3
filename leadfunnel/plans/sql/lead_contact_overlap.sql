-- lead_contact_overlap: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
, leads AS (SELECT DISTINCT lead_id FROM mkt_activities WHERE lead_id IS NOT NULL),
parts AS (
  SELECT 'contact_without_lead' AS part, count(*) AS n FROM con_v c WHERE c.lead_id IS NULL OR c.lead_id NOT IN (SELECT lead_id FROM leads)
  UNION ALL SELECT 'matched', count(*) FROM leads WHERE lead_id IN (SELECT lead_id FROM con_v WHERE lead_id IS NOT NULL)
  UNION ALL SELECT 'lead_without_contact', count(*) FROM leads WHERE lead_id NOT IN (SELECT lead_id FROM con_v WHERE lead_id IS NOT NULL))
SELECT part, n, CAST(n AS DOUBLE) / (SELECT sum(n) FROM parts) AS share FROM parts
