-- Every label of the three label columns with its row count and frequency rank.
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
SELECT column_name, label, CAST(n AS BIGINT) AS n_rows, CAST(idx AS INTEGER) AS label_index
FROM dict
