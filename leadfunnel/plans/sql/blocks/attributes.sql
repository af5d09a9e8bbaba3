attrs AS (
  SELECT activity_id,
    max(value) FILTER (WHERE name = 'Webpage URL') AS webpage_url,
    max(value) FILTER (WHERE name = 'Query Parameters') AS query_parameters,
    max(value) FILTER (WHERE name = 'Referrer URL') AS referrer_url,
    max(value) FILTER (WHERE name = 'Form Name') AS form_name,
    max(value) FILTER (WHERE name = 'Video watched (percentage)') AS video_percentage,
    max(value) FILTER (WHERE name = 'Video link') AS video_link
  FROM mkt_attributes
  WHERE name IN ('Webpage URL', 'Query Parameters', 'Referrer URL', 'Form Name', 'Video watched (percentage)', 'Video link')
  GROUP BY activity_id
)
