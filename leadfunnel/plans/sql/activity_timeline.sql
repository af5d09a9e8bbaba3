-- activity_timeline: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
SELECT DISTINCT contact_id, type_name, day, seniority, n FROM (
  SELECT s.contact_id, e.type_name, CAST(e.activity_date AS DATE) AS day, s.seniority, count(*) AS n
  FROM enriched2 e JOIN spine s ON s.lead_id = e.lead_id AND s.opportunity_id = e.opportunity_id
  GROUP BY e.opportunity_id, s.contact_id, e.type_name, CAST(e.activity_date AS DATE), s.seniority)
