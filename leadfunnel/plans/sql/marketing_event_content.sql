-- marketing_event_content: DuckDB statement of the same result, used to test the Spark job.
WITH
{{attributes}}
SELECT m.id, CASE WHEN coalesce(contains(lower(a.webpage_url), 'roi'), false) THEN 'roi'
      WHEN coalesce(contains(lower(a.webpage_url), 'buyer') OR contains(lower(a.webpage_url), 'koper') OR contains(lower(a.webpage_url), 'einkauf'), false) THEN 'b2b buyer'
      WHEN coalesce(contains(lower(m.primary_attribute_value), 'beginner'), false) THEN 'beginners handbook'
      WHEN coalesce(contains(lower(a.webpage_url), 'indust'), false) THEN 'industry focus'
      WHEN coalesce(contains(lower(a.webpage_url), 'transf'), false) THEN 'digital transformation'
      ELSE 'Other' END AS content_type
FROM (SELECT DISTINCT * FROM mkt_activities) m LEFT JOIN attrs a ON a.activity_id = m.id
