-- cv_summary: DuckDB statement of the same result, used to test the Spark job.
WITH
scored AS (
  SELECT opportunity_id, psl_date, CASE WHEN qo_date IS NOT NULL THEN 1 ELSE 0 END AS y,
    ((stage0_date IS NOT NULL)::INT + (stage1_date IS NOT NULL)::INT + (stage2_date IS NOT NULL)::INT + (stage3_date IS NOT NULL)::INT
     + (stage4_date IS NOT NULL)::INT + (stage5_date IS NOT NULL)::INT + (stage6_date IS NOT NULL)::INT) / 7.0 AS score
  FROM stage_dates WHERE psl_date IS NOT NULL
),
folds AS (SELECT *, dayofmonth(psl_date) % 10 AS fold FROM scored),
cand AS (SELECT unnest([0.25, 0.5, 0.75]) AS c),
fm AS (
  SELECT c.c AS candidate, f.fold,
    avg(CASE WHEN (f.score >= c.c)::INT = f.y THEN 1.0 ELSE 0.0 END) AS accuracy,
    CAST(count(*) FILTER (WHERE f.y = 1 AND f.score >= c.c) AS DOUBLE) / nullif(count(*) FILTER (WHERE f.y = 1), 0) AS sens,
    CAST(count(*) FILTER (WHERE f.y = 0 AND f.score < c.c) AS DOUBLE) / nullif(count(*) FILTER (WHERE f.y = 0), 0) AS spec
  FROM folds f, cand c GROUP BY c.c, f.fold),
lm AS (SELECT candidate, fold, 'accuracy' AS metric, accuracy AS v FROM fm UNION ALL SELECT candidate, fold, 'sens', sens FROM fm UNION ALL SELECT candidate, fold, 'spec', spec FROM fm),
summary AS (SELECT CAST(candidate AS DOUBLE) AS candidate, metric, avg(v) AS mean, count(v) AS n,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) / sqrt(count(v)) END AS std_err FROM lm WHERE v IS NOT NULL GROUP BY candidate, metric)
SELECT * FROM summary
