-- grouped_folds: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT account_id, opportunity_id, contact_id, CAST(CAST(('0x' || substr(md5('1984:' || account_id), 1, 8)) AS UBIGINT) % 10 AS INTEGER) AS fold FROM spine WHERE CAST(('0x' || substr(md5('1998:' || account_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7
