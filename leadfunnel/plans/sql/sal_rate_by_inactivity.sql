-- sal_rate_by_inactivity: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}},
cnt AS (
  SELECT lead_id, opportunity_id,
    count(*) FILTER (WHERE activity_type_id = 1) AS type_1,
    count(*) FILTER (WHERE activity_type_id = 2) AS type_2,
    count(*) FILTER (WHERE activity_type_id = 9) AS type_9,
    count(*) FILTER (WHERE activity_type_id = 10) AS type_10,
    count(*) FILTER (WHERE activity_type_id = 11) AS type_11,
    count(*) FILTER (WHERE activity_type_id = 147) AS type_147,
    count(*) FILTER (WHERE activity_type_id = 100021) AS type_100021,
    count(*) AS total_activities
  FROM enriched2 GROUP BY lead_id, opportunity_id
),
spine_rows AS (
  SELECT s.qo, CASE WHEN st.sal_date IS NOT NULL THEN 1 ELSE 0 END AS sal,
    coalesce(c.type_1, 0) AS type_1,
    coalesce(c.type_2, 0) AS type_2,
    coalesce(c.type_9, 0) AS type_9,
    coalesce(c.type_10, 0) AS type_10,
    coalesce(c.type_11, 0) AS type_11,
    coalesce(c.type_147, 0) AS type_147,
    coalesce(c.type_100021, 0) AS type_100021,
    coalesce(c.total_activities, 0) AS total_activities
  FROM spine s
  LEFT JOIN cnt c ON c.lead_id = s.lead_id AND c.opportunity_id = s.opportunity_id
  LEFT JOIN stage_dates st ON st.opportunity_id = s.opportunity_id
),
long AS (
  UNPIVOT (SELECT *, total_activities > 10 AS very_active FROM spine_rows)
  ON type_1, type_2, type_9, type_10, type_11, type_147, type_100021, total_activities INTO NAME variable VALUE value
)
SELECT variable, very_active, value = 0 AS is_zero, count(*) AS rows, avg(sal) AS sal_rate, avg(qo) AS qo_rate
FROM long GROUP BY variable, very_active, value = 0
