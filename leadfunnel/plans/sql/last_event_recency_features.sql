-- last_event_recency_features: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}},
anchored AS (
  SELECT *, CASE WHEN count(*) OVER w = count(activity_date) OVER w
                 THEN date_diff('microsecond', activity_date, max(activity_date) OVER w) / 86400000000.0 END AS d
  FROM enriched2 WINDOW w AS (PARTITION BY lead_id, opportunity_id, activity_type_id)
),
bucketed AS (
  SELECT *, CASE WHEN d <= 3 THEN '3days' WHEN d <= 7 THEN '7days' WHEN d <= 30 THEN '30days' WHEN d > 30 THEN '30daysplus' END AS b,
    polarity = 'Positive_Mkto' AS pos
  FROM anchored
),
counts AS (
  SELECT lead_id, opportunity_id,
    count(*) FILTER (WHERE pos AND b = '3days') AS pos_3days, count(*) FILTER (WHERE pos AND b = '7days') AS pos_7days,
    count(*) FILTER (WHERE pos AND b = '30days') AS pos_30days, count(*) FILTER (WHERE pos AND b = '30daysplus') AS pos_30daysplus,
    count(*) FILTER (WHERE NOT pos AND b = '3days') AS neg_3days, count(*) FILTER (WHERE NOT pos AND b = '7days') AS neg_7days,
    count(*) FILTER (WHERE NOT pos AND b = '30days') AS neg_30days, count(*) FILTER (WHERE NOT pos AND b = '30daysplus') AS neg_30daysplus,
    count(*) FILTER (WHERE b IS DISTINCT FROM recency) AS moved
  FROM bucketed GROUP BY lead_id, opportunity_id
)
SELECT p.lead_id, p.opportunity_id, c.* EXCLUDE (lead_id, opportunity_id), p.qo
FROM pairs p LEFT JOIN counts c ON c.lead_id = p.lead_id AND c.opportunity_id = p.opportunity_id
