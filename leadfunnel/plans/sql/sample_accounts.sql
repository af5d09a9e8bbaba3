-- sample_accounts: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}}
, chosen AS (SELECT account_id FROM (SELECT DISTINCT account_id FROM spine) ORDER BY CAST(('0x' || substr(md5('1:' || account_id), 1, 8)) AS UBIGINT), account_id LIMIT 50)
SELECT account_id, opportunity_id, contact_id, qo FROM spine WHERE account_id IN (SELECT account_id FROM chosen)
