-- lift_curve: DuckDB statement of the same result, used to test the Spark job.
WITH
scored AS (
  SELECT opportunity_id, psl_date, CASE WHEN qo_date IS NOT NULL THEN 1 ELSE 0 END AS y,
    ((stage0_date IS NOT NULL)::INT + (stage1_date IS NOT NULL)::INT + (stage2_date IS NOT NULL)::INT + (stage3_date IS NOT NULL)::INT
     + (stage4_date IS NOT NULL)::INT + (stage5_date IS NOT NULL)::INT + (stage6_date IS NOT NULL)::INT) / 7.0 AS score
  FROM stage_dates WHERE psl_date IS NOT NULL
)
, tot AS (SELECT count(*) AS nr, count(*) FILTER (WHERE y = 1) AS np FROM scored),
pts AS (SELECT t.score,
  100.0 * (SELECT count(*) FROM scored WHERE score >= t.score) / nullif(tot.nr, 0) AS pct_tested,
  100.0 * (SELECT count(*) FROM scored WHERE y = 1 AND score >= t.score) / nullif(tot.np, 0) AS pct_found
  FROM (SELECT DISTINCT score FROM scored) t, tot)
SELECT CAST(score AS DOUBLE) AS threshold, pct_tested, pct_found, pct_found / nullif(pct_tested, 0) AS lift FROM pts
