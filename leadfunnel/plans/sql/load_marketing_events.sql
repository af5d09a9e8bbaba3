-- load_marketing_events: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
SELECT id, lead_id, activity_type_id, type_name, primary_attribute_value, activity_date FROM ev
