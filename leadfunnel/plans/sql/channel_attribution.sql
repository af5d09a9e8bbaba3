-- channel_attribution: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}},
{{attributes}},
{{channels}},
touches AS (
  SELECT e.opportunity_id, c.channel,
    row_number() OVER (PARTITION BY e.opportunity_id ORDER BY e.activity_date, e.id) AS pos,
    count(*) OVER (PARTITION BY e.opportunity_id) AS n
  FROM enriched2 e JOIN channels c ON c.activity_id = e.id
  WHERE e.qo = 1 AND e.activity_date IS NOT NULL AND c.channel IS NOT NULL
),
untouched AS (
  SELECT count(DISTINCT opportunity_id) AS n FROM spine
  WHERE qo = 1 AND opportunity_id NOT IN (SELECT opportunity_id FROM touches)
)
SELECT channel, count(DISTINCT opportunity_id) AS opportunities, count(*) FILTER (WHERE pos = 1) AS first_touch,
  count(*) FILTER (WHERE pos = n) AS last_touch, sum(1.0 / n) AS linear
FROM touches GROUP BY channel
UNION ALL SELECT 'none', n, n, n, CAST(n AS DOUBLE) FROM untouched WHERE n > 0
