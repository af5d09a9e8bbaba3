-- roc_curve: DuckDB statement of the same result, used to test the Spark job.
WITH
scored AS (
  SELECT opportunity_id, psl_date, CASE WHEN qo_date IS NOT NULL THEN 1 ELSE 0 END AS y,
    ((stage0_date IS NOT NULL)::INT + (stage1_date IS NOT NULL)::INT + (stage2_date IS NOT NULL)::INT + (stage3_date IS NOT NULL)::INT
     + (stage4_date IS NOT NULL)::INT + (stage5_date IS NOT NULL)::INT + (stage6_date IS NOT NULL)::INT) / 7.0 AS score
  FROM stage_dates WHERE psl_date IS NOT NULL
)
, tot AS (SELECT count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM scored)
SELECT CAST(t.score AS DOUBLE) AS threshold,
  CAST((SELECT count(*) FROM scored WHERE y = 1 AND score >= t.score) AS DOUBLE) / nullif(tot.np, 0) AS sensitivity,
  CAST((SELECT count(*) FROM scored WHERE y = 0 AND score < t.score) AS DOUBLE) / nullif(tot.nn, 0) AS specificity
FROM (SELECT DISTINCT score FROM scored) t, tot
UNION ALL SELECT CAST('-Infinity' AS DOUBLE), CAST(np AS DOUBLE) / nullif(np, 0), 0.0 / nullif(nn, 0) FROM tot
UNION ALL SELECT CAST('Infinity' AS DOUBLE), 0.0 / nullif(np, 0), CAST(nn AS DOUBLE) / nullif(nn, 0) FROM tot
