-- attendance_counts: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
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
act_pairs AS (
  SELECT a.*, s.opportunity_id AS s_opp, s.contact_id AS s_con FROM acts a JOIN spine s
    ON (a.regarding_id = s.opportunity_id OR a.regarding_id = s.contact_id OR a.regarding_id = s.account_id)
   AND (s.qo_date IS NULL OR a.created_on <= s.qo_date)
)
SELECT contact_id, subscription_status, non_attendance_reason, count(DISTINCT activity_id) AS n FROM visits GROUP BY ALL
