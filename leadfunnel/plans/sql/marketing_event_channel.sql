-- marketing_event_channel: DuckDB statement of the same result, used to test the Spark job.
WITH
{{attributes}},
{{channels}}
SELECT activity_id, source, medium, source_medium, channel FROM channels
