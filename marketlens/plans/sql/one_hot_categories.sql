-- One-hot lists: k labels give k - 1 slots in rank order; the last label is all zeros.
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
, sizes AS (SELECT column_name, count(*) AS k FROM dict GROUP BY 1)
SELECT r.record_id,
  list_transform(range(0, (SELECT k FROM sizes WHERE column_name = 'Education') - 1),
                 lambda i: CASE WHEN i = de.idx THEN 1.0 ELSE 0.0 END) AS edu_vec,
  list_transform(range(0, (SELECT k FROM sizes WHERE column_name = 'Marital_Status') - 1),
                 lambda i: CASE WHEN i = dm.idx THEN 1.0 ELSE 0.0 END) AS mar_vec
FROM campaign_raw r
JOIN dict de ON de.column_name = 'Education' AND de.label = r.Education
JOIN dict dm ON dm.column_name = 'Marital_Status' AND dm.label = r.Marital_Status
