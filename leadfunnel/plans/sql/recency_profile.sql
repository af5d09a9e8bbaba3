-- recency_profile: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
SELECT recency, qo, count(*) AS leads, avg(n) AS mean_events FROM (SELECT lead_id, recency, qo, count(*) AS n FROM enriched2 GROUP BY ALL) GROUP BY recency, qo
