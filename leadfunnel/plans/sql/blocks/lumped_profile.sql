erp_n AS (SELECT erp0 AS lvl, count(DISTINCT contact_id) AS n FROM prof0 GROUP BY erp0),
src_n AS (SELECT lead_source0 AS lvl, count(DISTINCT contact_id) AS n FROM prof0 GROUP BY lead_source0),
ind_n AS (SELECT industry0 AS lvl, count(DISTINCT contact_id) AS n FROM prof0 GROUP BY industry0),
prof AS (
  SELECT p.*,
    CASE WHEN e.n >= 1000 THEN p.erp0 ELSE 'Other' END AS erp,
    CASE WHEN l.n >= 1000 THEN p.lead_source0 ELSE 'Other' END AS lead_source,
    CASE WHEN i.n >= 1000 THEN p.industry0 ELSE 'Other' END AS industry
  FROM prof0 p
  JOIN erp_n e ON e.lvl IS NOT DISTINCT FROM p.erp0
  JOIN src_n l ON l.lvl IS NOT DISTINCT FROM p.lead_source0
  JOIN ind_n i ON i.lvl IS NOT DISTINCT FROM p.industry0
)
