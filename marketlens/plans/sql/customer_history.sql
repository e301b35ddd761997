-- Each customer's export record and counting changes in order; deletes end a version and start none.
WITH ch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID, changed_at ORDER BY change_id DESC) AS rn FROM (
      SELECT DISTINCT change_id, ID, lower(trim(op)) AS op, changed_at, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain
      FROM campaign_updates WHERE lower(trim(op)) IN ('upsert', 'delete'))
  ) WHERE rn = 1
),
base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY record_id DESC) AS rn FROM campaign_raw) WHERE rn = 1
),
ev AS (
  SELECT ID, 'upsert' AS op, CAST(NULL AS TIMESTAMPTZ) AS valid_from, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain FROM base
  UNION ALL
  SELECT ID, op, changed_at, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain FROM ch
),
closed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY ID ORDER BY valid_from NULLS FIRST) AS valid_to FROM ev
)
SELECT ID, CAST(row_number() OVER (PARTITION BY ID ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
  Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, valid_from, valid_to
FROM closed WHERE op = 'upsert'
