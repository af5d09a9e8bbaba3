-- activity_type_frequency: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}}
, e AS (SELECT activity_type_id, type_name,
    CASE WHEN activity_type_id IN (1, 2, 10, 11, 147, 100021) THEN 'Positive_Mkto' ELSE 'Negative_Mkto' END AS polarity,
    count(*) AS events, count(DISTINCT lead_id) AS leads FROM ev GROUP BY ALL),
p AS (SELECT activity_type_id, count(*) AS pairs, count(DISTINCT opportunity_id) AS opportunities FROM enriched2 GROUP BY 1)
SELECT e.activity_type_id, e.type_name, e.polarity, e.events, e.leads, coalesce(p.pairs, 0) AS pairs, coalesce(p.opportunities, 0) AS opportunities
FROM e LEFT JOIN p USING (activity_type_id)
