-- distinct_entity_counts: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT count(*) AS rows, count(DISTINCT contact_id) AS contacts, count(DISTINCT account_id) AS accounts, count(DISTINCT opportunity_id) AS opportunities, count(DISTINCT opportunity_id) FILTER (WHERE qo = 1) AS converted FROM spine
