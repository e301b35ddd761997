-- The merge using only changes made at or before 2025-02-15 00:00 UTC.
WITH ch AS (
  SELECT DISTINCT change_id, ID, lower(trim(op)) AS op, changed_at, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain
  FROM campaign_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
    AND changed_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
  ) WHERE rn = 1
),
base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY record_id DESC) AS rn FROM campaign_raw
  ) WHERE rn = 1 AND ID NOT IN (SELECT ID FROM win)
)
SELECT ID, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, CAST(NULL AS TIMESTAMPTZ) AS changed_at FROM base
UNION ALL
SELECT ID, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, changed_at FROM win WHERE op = 'upsert'
