-- Folded forms (trimmed of white space and no-break space, lower-cased) covering
-- two or more stored labels.
WITH labels AS (
  SELECT 'Education' AS column_name, Education AS label, count(*) AS n FROM campaign_raw GROUP BY 2
  UNION ALL SELECT 'Marital_Status', Marital_Status, count(*) FROM campaign_raw GROUP BY 2
  UNION ALL SELECT 'Dt_Customer', Dt_Customer, count(*) FROM campaign_raw GROUP BY 2
)
SELECT column_name, lower(trim(label, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS folded,
  count(*) AS n_labels, sum(n) AS n_rows
FROM labels WHERE label IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
