-- activity_time_span: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
SELECT 'psl' AS measure, min(t) AS earliest, max(t) AS latest, date_diff('microsecond', min(t), max(t)) / 86400000000.0 AS span_days FROM (SELECT psl_date AS t FROM spine)
UNION ALL
SELECT 'conversion' AS measure, min(t) AS earliest, max(t) AS latest, date_diff('microsecond', min(t), max(t)) / 86400000000.0 AS span_days FROM (SELECT qo_date AS t FROM spine)
UNION ALL
SELECT 'activity' AS measure, min(t) AS earliest, max(t) AS latest, date_diff('microsecond', min(t), max(t)) / 86400000000.0 AS span_days FROM (SELECT activity_date AS t FROM enriched2)
