-- enrich_events: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
SELECT id, lead_id, opportunity_id, activity_type_id, activity_date, recency_days, recency, polarity FROM enriched2
