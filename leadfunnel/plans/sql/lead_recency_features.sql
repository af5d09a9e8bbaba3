-- lead_recency_features: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}},
rc AS (
  SELECT lead_id, opportunity_id,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '3days') AS pos_3days,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '7days') AS pos_7days,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '30days') AS pos_30days,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND recency = '30daysplus') AS pos_30daysplus,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '3days') AS neg_3days,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '7days') AS neg_7days,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '30days') AS neg_30days,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND recency = '30daysplus') AS neg_30daysplus
  FROM enriched2 GROUP BY lead_id, opportunity_id
),
recency_features AS (
  SELECT p.lead_id, p.opportunity_id, rc.pos_3days, rc.pos_7days, rc.pos_30days, rc.pos_30daysplus, rc.neg_3days, rc.neg_7days, rc.neg_30days, rc.neg_30daysplus, p.qo
  FROM (SELECT DISTINCT lead_id, opportunity_id, qo FROM spine WHERE lead_id IS NOT NULL) p
  LEFT JOIN rc ON rc.lead_id = p.lead_id AND rc.opportunity_id = p.opportunity_id
)
SELECT * FROM recency_features
