-- mean_activity_by_business_size: DuckDB statement of the same result, used to test the Spark job.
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
),
acc_v AS (
  SELECT * EXCLUDE (rn, valid_from, valid_to) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) AS rn
    FROM (SELECT DISTINCT * FROM crm_accounts WHERE valid_from < TIMESTAMP '2021-04-01 00:00:00' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2021-04-01 00:00:00'))
  ) WHERE rn = 1
),
rows AS (
  SELECT s.contact_id, s.qo, a.business_size,
         pos_3days + pos_7days + pos_30days + pos_30daysplus + neg_3days + neg_7days + neg_30days + neg_30daysplus AS total
  FROM spine s JOIN recency_features r ON r.lead_id = s.lead_id AND r.opportunity_id = s.opportunity_id
  LEFT JOIN acc_v a ON upper(a.account_id) = s.account_id
  WHERE pos_3days + pos_7days + pos_30days + pos_30daysplus + neg_3days + neg_7days + neg_30days + neg_30daysplus IS NOT NULL
),
per_contact AS (SELECT contact_id, qo, business_size, avg(total) AS m FROM rows GROUP BY ALL)
SELECT qo, business_size,
       CASE business_size WHEN 'Less than $25 M' THEN 1 WHEN 'Between $25 and $200 M' THEN 2
            WHEN 'Between $200 and $500 M' THEN 3 WHEN 'More than $500 M' THEN 4 END AS size_rank,
       count(*) AS contacts, avg(m) AS mean_total
FROM per_contact GROUP BY qo, business_size
