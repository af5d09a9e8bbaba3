-- confusion_matrix: DuckDB statement of the same result, used to test the Spark job.
WITH
scored AS (
  SELECT opportunity_id, psl_date, CASE WHEN qo_date IS NOT NULL THEN 1 ELSE 0 END AS y,
    ((stage0_date IS NOT NULL)::INT + (stage1_date IS NOT NULL)::INT + (stage2_date IS NOT NULL)::INT + (stage3_date IS NOT NULL)::INT
     + (stage4_date IS NOT NULL)::INT + (stage5_date IS NOT NULL)::INT + (stage6_date IS NOT NULL)::INT) / 7.0 AS score
  FROM stage_dates WHERE psl_date IS NOT NULL
)
SELECT CAST(t.truth AS INTEGER) AS truth, CAST(p.prediction AS INTEGER) AS prediction,
  (SELECT count(*) FROM scored WHERE y = t.truth AND (score >= 0.5)::INT = p.prediction) AS n
FROM (SELECT unnest([0, 1]) AS truth) t, (SELECT unnest([0, 1]) AS prediction) p
