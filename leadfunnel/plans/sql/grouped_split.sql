-- grouped_split: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
SELECT account_id, opportunity_id, contact_id, CASE WHEN CAST(('0x' || substr(md5('1998:' || account_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side FROM spine
