ev AS (
  SELECT e.id, e.lead_id, e.activity_type_id, t.name AS type_name, e.primary_attribute_value, e.activity_date
  FROM (SELECT DISTINCT * FROM mkt_activities) e
  LEFT JOIN activity_types t ON t.activity_type_id = e.activity_type_id
  WHERE e.activity_type_id NOT IN (3, 12, 13, 22, 24, 25, 27, 32, 37, 38, 39, 40, 41, 46, 47, 101, 102, 104, 108, 110, 111, 112, 113, 114, 115, 123, 145, 300, 302, 100001, 100002, 100003, 100004, 100005, 100006, 100007, 100010, 100022)
),
pairs AS (SELECT DISTINCT lead_id, opportunity_id, qo_date, qo FROM spine WHERE lead_id IS NOT NULL),
kept AS (
  SELECT e.id, e.lead_id, p.opportunity_id, e.activity_type_id, e.type_name, e.activity_date, p.qo_date, p.qo
  FROM ev e JOIN pairs p ON e.lead_id = p.lead_id
  WHERE NOT coalesce(e.activity_date > p.qo_date, false)
),
last AS (
  SELECT lead_id, activity_type_id,
         CASE WHEN count(activity_date) = count(*) THEN max(activity_date) END AS last_date
  FROM kept GROUP BY lead_id, activity_type_id
),
enriched AS (
  SELECT k.*, date_diff('microsecond', k.activity_date, coalesce(k.qo_date, l.last_date)) / 86400000000.0 AS recency_days
  FROM kept k JOIN last l ON l.lead_id = k.lead_id AND l.activity_type_id = k.activity_type_id
),
enriched2 AS (
  SELECT *,
    CASE WHEN recency_days IS NULL THEN NULL
      WHEN recency_days >= 0 AND recency_days <= 3 THEN '3days'
      WHEN recency_days > 3 AND recency_days <= 7 THEN '7days'
      WHEN recency_days > 7 AND recency_days <= 30 THEN '30days'
      ELSE '30daysplus' END AS recency,
    CASE WHEN activity_type_id IN (1, 2, 10, 11, 147, 100021) THEN 'Positive_Mkto' ELSE 'Negative_Mkto' END AS polarity
  FROM enriched
)
