-- conversion_by_source_and_activity: DuckDB statement of the same result, used to test the Spark job.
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
act_pairs AS (
  SELECT a.*, s.opportunity_id AS s_opp, s.contact_id AS s_con FROM acts a JOIN spine s
    ON (a.regarding_id = s.opportunity_id OR a.regarding_id = s.contact_id OR a.regarding_id = s.account_id)
   AND (s.qo_date IS NULL OR a.created_on <= s.qo_date)
),
completed AS (SELECT * FROM act_pairs WHERE activity_type IN ('phonecall', 'email') AND state_name = 'Completed'),
lvl AS (
  SELECT regarding_id,
    count(DISTINCT activity_id) FILTER (WHERE activity_type = 'phonecall') AS calls,
    count(DISTINCT activity_id) FILTER (WHERE activity_type = 'email') AS mails
  FROM completed GROUP BY regarding_id
),
vis AS (
  SELECT v.contact_id,
    count(*) FILTER (WHERE v.priority = 'Hot') AS hot,
    count(*) FILTER (WHERE v.priority = 'Warm') AS warm,
    count(*) FILTER (WHERE v.priority = 'Cold') AS cold
  FROM visits v JOIN spine s ON s.contact_id = v.contact_id AND (s.qo_date IS NULL OR v.created_on <= s.qo_date)
  GROUP BY v.contact_id
),
sf_raw AS (
  SELECT s.opportunity_id, s.contact_id,
    coalesce(o.calls, 0) + coalesce(c.calls, 0) + coalesce(a.calls, 0) AS phonecall_completed,
    coalesce(o.mails, 0) + coalesce(c.mails, 0) + coalesce(a.mails, 0) AS email_completed,
    coalesce(v.hot, 0) AS hot, coalesce(v.warm, 0) AS warm, coalesce(v.cold, 0) AS cold
  FROM spine s
  LEFT JOIN lvl o ON o.regarding_id = s.opportunity_id
  LEFT JOIN lvl c ON c.regarding_id = s.contact_id
  LEFT JOIN lvl a ON a.regarding_id = s.account_id
  LEFT JOIN vis v ON v.contact_id = s.contact_id
),
sf AS (
  SELECT opportunity_id, contact_id,
    CASE WHEN phonecall_completed + email_completed + hot + warm + cold > 0 THEN phonecall_completed END AS phonecall_completed,
    CASE WHEN phonecall_completed + email_completed + hot + warm + cold > 0 THEN email_completed END AS email_completed,
    CASE WHEN phonecall_completed + email_completed + hot + warm + cold > 0 THEN hot END AS hot,
    CASE WHEN phonecall_completed + email_completed + hot + warm + cold > 0 THEN warm END AS warm,
    CASE WHEN phonecall_completed + email_completed + hot + warm + cold > 0 THEN cold END AS cold
  FROM sf_raw
),
anyact AS (
SELECT s.opportunity_id, s.contact_id,
  CASE WHEN coalesce(f.phonecall_completed, 0) + coalesce(f.email_completed, 0) + coalesce(f.hot, 0) + coalesce(f.warm, 0) + coalesce(f.cold, 0) >= 1 THEN 1 ELSE 0 END AS has_sales,
  CASE WHEN EXISTS (SELECT 1 FROM enriched2 e WHERE e.lead_id = s.lead_id AND e.opportunity_id = s.opportunity_id) THEN 1 ELSE 0 END AS has_marketing,
  s.qo
FROM spine s LEFT JOIN sf f ON f.opportunity_id = s.opportunity_id AND f.contact_id = s.contact_id
)
SELECT o.validated_creation_source, a.has_marketing = 1 AS had_marketing, count(*) AS rows, sum(a.qo) AS converted,
       avg(a.qo) AS rate
FROM anyact a LEFT JOIN opp_v o ON o.opportunity_id = a.opportunity_id
GROUP BY o.validated_creation_source, a.has_marketing = 1
