-- employee_histogram: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{profile}},
{{lumped_profile}}
, v AS (SELECT CAST(number_of_employees AS DOUBLE) AS x FROM (SELECT DISTINCT account_id, number_of_employees FROM prof0) WHERE number_of_employees IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS width FROM v),
b AS (SELECT CASE WHEN st.hi = st.lo THEN 1 ELSE least(CAST(floor((x - st.lo) / st.width) AS BIGINT) + 1, 30) END AS bin FROM v, st),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, st.lo + (g.bin - 1) * st.width AS bin_lo, st.lo + (g.bin - 1) * st.width + st.width AS bin_hi, coalesce(c.n, 0) AS n
FROM st, (SELECT unnest(generate_series(1, 30)) AS bin) g LEFT JOIN c ON c.bin = g.bin WHERE st.lo IS NOT NULL
