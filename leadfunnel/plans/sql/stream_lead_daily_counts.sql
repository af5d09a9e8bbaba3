-- stream_lead_daily_counts: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
sev AS (
  SELECT e.id, e.lead_id, e.activity_type_id, e.activity_date,
    CASE WHEN e.activity_type_id IN (1, 2, 10, 11, 147, 100021) THEN 'Positive_Mkto' ELSE 'Negative_Mkto' END AS polarity
  FROM (SELECT DISTINCT * FROM mkt_activities) e
  WHERE e.activity_type_id NOT IN (3, 12, 13, 22, 24, 25, 27, 32, 37, 38, 39, 40, 41, 46, 47, 101, 102, 104, 108, 110, 111, 112, 113, 114, 115, 123, 145, 300, 302, 100001, 100002, 100003, 100004, 100005, 100006, 100007, 100010, 100022)
)
SELECT lead_id, CAST(activity_date AS DATE) AS day, polarity, count(DISTINCT id) AS n FROM sev WHERE lead_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL
