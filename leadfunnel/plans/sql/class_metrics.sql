-- class_metrics: DuckDB statement of the same result, used to test the Spark job.
WITH
scored AS (
  SELECT opportunity_id, psl_date, CASE WHEN qo_date IS NOT NULL THEN 1 ELSE 0 END AS y,
    ((stage0_date IS NOT NULL)::INT + (stage1_date IS NOT NULL)::INT + (stage2_date IS NOT NULL)::INT + (stage3_date IS NOT NULL)::INT
     + (stage4_date IS NOT NULL)::INT + (stage5_date IS NOT NULL)::INT + (stage6_date IS NOT NULL)::INT) / 7.0 AS score
  FROM stage_dates WHERE psl_date IS NOT NULL
)
SELECT 'accuracy' AS metric, avg(CASE WHEN (score >= 0.5)::INT = y THEN 1.0 ELSE 0.0 END) AS estimate FROM scored
UNION ALL SELECT 'sens', CAST(count(*) FILTER (WHERE y = 1 AND score >= 0.5) AS DOUBLE) / nullif(count(*) FILTER (WHERE y = 1), 0) FROM scored
UNION ALL SELECT 'spec', CAST(count(*) FILTER (WHERE y = 0 AND score < 0.5) AS DOUBLE) / nullif(count(*) FILTER (WHERE y = 0), 0) FROM scored
