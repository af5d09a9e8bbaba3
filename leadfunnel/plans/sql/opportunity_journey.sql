-- opportunity_journey: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}},
acts AS (
  SELECT DISTINCT activity_id, regarding_id, id_type,
    CASE WHEN activity_type IN ('new_consultancycall', 'new_discoverycall') THEN 'othercall' ELSE activity_type END AS activity_type,
    state_name, call_duration, created_on
  FROM crm_activities
  WHERE regarding_id IS NOT NULL AND status_name <> 'Sent'
    AND activity_type NOT IN ('new_partnerreadiness', 'new_pipelineupdate')
    AND id_type IN ('contact', 'account', 'opportunity') AND created_on < TIMESTAMP '2021-04-01 00:00:00'
),
visits AS (
  SELECT DISTINCT activity_id, contact_id, priority, subscription_status, non_attendance_reason, created_on
  FROM event_visits WHERE deleted_on IS NULL AND contact_id IS NOT NULL AND created_on < TIMESTAMP '2021-04-01 00:00:00'
),
touches AS (
  SELECT s.opportunity_id, 'sales' AS kind, a.activity_id AS touch_id, a.activity_type AS type, a.created_on AS touched_at
  FROM acts a JOIN spine s ON a.regarding_id IN (s.opportunity_id, s.contact_id, s.account_id)
  WHERE s.qo_date IS NULL OR a.created_on <= s.qo_date
  UNION SELECT s.opportunity_id, 'visit', v.activity_id, v.subscription_status, v.created_on
  FROM visits v JOIN spine s ON v.contact_id = s.contact_id WHERE s.qo_date IS NULL OR v.created_on <= s.qo_date
  UNION SELECT opportunity_id, 'marketing', CAST(id AS VARCHAR), type_name, activity_date FROM enriched2
)
SELECT t.opportunity_id,
  row_number() OVER (PARTITION BY t.opportunity_id ORDER BY t.touched_at NULLS LAST, t.kind, t.touch_id) AS seq,
  t.kind, t.touch_id, t.type, t.touched_at,
  date_diff('microsecond', o.psl_date, t.touched_at) / 86400000000.0 AS days
FROM touches t JOIN (SELECT DISTINCT opportunity_id, psl_date FROM spine) o USING (opportunity_id)
