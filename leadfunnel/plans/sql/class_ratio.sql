-- class_ratio: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT count(*) FILTER (WHERE qo = 0) AS negatives, count(*) FILTER (WHERE qo = 1) AS positives, CAST(count(*) FILTER (WHERE qo = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE qo = 1), 0) AS ratio FROM spine
