-- Frequency-rank index of each label column (count descending, then label).
WITH counts AS (
  SELECT 'Education' AS column_name, Education AS label, count(*) AS n FROM campaign_raw GROUP BY 2
  UNION ALL SELECT 'Marital_Status', Marital_Status, count(*) FROM campaign_raw GROUP BY 2
  UNION ALL SELECT 'Dt_Customer', Dt_Customer, count(*) FROM campaign_raw GROUP BY 2
),
dict AS (
  SELECT column_name, label, n,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label ASC) - 1 AS idx
  FROM counts
)
SELECT r.record_id, CAST(de.idx AS INTEGER) AS Edu, CAST(dm.idx AS INTEGER) AS Mar_st,
  CAST(dd.idx AS INTEGER) AS Dt
FROM campaign_raw r
JOIN dict de ON de.column_name = 'Education' AND de.label = r.Education
JOIN dict dm ON dm.column_name = 'Marital_Status' AND dm.label = r.Marital_Status
JOIN dict dd ON dd.column_name = 'Dt_Customer' AND dd.label = r.Dt_Customer
