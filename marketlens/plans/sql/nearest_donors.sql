-- For each record missing Income after indexing and masking: its 10 nearest donors
-- with rank, distance and the donor's Income.
WITH counts AS (
  SELECT 'Education' AS column_name, Education AS label, count(*) AS n FROM campaign_raw GROUP BY 2
  UNION ALL SELECT 'Marital_Status', Marital_Status, count(*) FROM campaign_raw GROUP BY 2
  UNION ALL SELECT 'Dt_Customer', Dt_Customer, count(*) FROM campaign_raw GROUP BY 2
),
dict AS (
  SELECT column_name, label,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label ASC) - 1 AS idx
  FROM counts
),
m AS (
  SELECT r.record_id,
    CAST(CASE WHEN r.ID BETWEEN 1 AND 1000 THEN NULL ELSE r.ID END AS DOUBLE) AS ID,
    CAST(r.Year_Birth AS DOUBLE) AS Year_Birth,
    CAST(CASE WHEN r.Income BETWEEN 0 AND 10000 THEN NULL ELSE r.Income END AS DOUBLE) AS Income,
    CAST(r.Kidhome AS DOUBLE) AS Kidhome,
    CAST(r.Teenhome AS DOUBLE) AS Teenhome,
    CAST(r.Recency AS DOUBLE) AS Recency,
    CAST(r.MntWines AS DOUBLE) AS MntWines,
    CAST(r.MntMeatProducts AS DOUBLE) AS MntMeatProducts,
    CAST(r.MntDairy AS DOUBLE) AS MntDairy,
    CAST(r.MntSnacks AS DOUBLE) AS MntSnacks,
    CAST(r.NumWebVisits AS DOUBLE) AS NumWebVisits,
    CAST(r.NumStorePurchases AS DOUBLE) AS NumStorePurchases,
    CAST(r.Complain AS DOUBLE) AS Complain,
    CAST(dm.idx AS DOUBLE) AS Mar_st,
    CAST(de.idx AS DOUBLE) AS Edu,
    CAST(dd.idx AS DOUBLE) AS Dt
  FROM campaign_raw r
  JOIN dict de ON de.column_name = 'Education' AND de.label = r.Education
  JOIN dict dm ON dm.column_name = 'Marital_Status' AND dm.label = r.Marital_Status
  JOIN dict dd ON dd.column_name = 'Dt_Customer' AND dd.label = r.Dt_Customer
),
donors AS (SELECT * FROM m WHERE true),
receivers AS (SELECT * FROM m WHERE ID IS NULL OR Year_Birth IS NULL OR Income IS NULL OR Kidhome IS NULL OR Teenhome IS NULL OR Recency IS NULL OR MntWines IS NULL OR MntMeatProducts IS NULL OR MntDairy IS NULL OR MntSnacks IS NULL OR NumWebVisits IS NULL OR NumStorePurchases IS NULL OR Complain IS NULL OR Mar_st IS NULL OR Edu IS NULL OR Dt IS NULL),
missing AS (
  SELECT record_id, target
  FROM (SELECT record_id, ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, Mar_st, Edu, Dt FROM receivers)
  UNPIVOT INCLUDE NULLS (v FOR target IN (ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, Mar_st, Edu, Dt))
  WHERE v IS NULL
),
present AS (
  SELECT record_id, target, v
  FROM (SELECT record_id, ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, Mar_st, Edu, Dt FROM donors)
  UNPIVOT (v FOR target IN (ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, Mar_st, Edu, Dt))
),
pairs AS (
  SELECT a.record_id AS rid, b.record_id AS did,
    coalesce((a.ID - b.ID) * (a.ID - b.ID), 0)
      + coalesce((a.Year_Birth - b.Year_Birth) * (a.Year_Birth - b.Year_Birth), 0)
      + coalesce((a.Income - b.Income) * (a.Income - b.Income), 0)
      + coalesce((a.Kidhome - b.Kidhome) * (a.Kidhome - b.Kidhome), 0)
      + coalesce((a.Teenhome - b.Teenhome) * (a.Teenhome - b.Teenhome), 0)
      + coalesce((a.Recency - b.Recency) * (a.Recency - b.Recency), 0)
      + coalesce((a.MntWines - b.MntWines) * (a.MntWines - b.MntWines), 0)
      + coalesce((a.MntMeatProducts - b.MntMeatProducts) * (a.MntMeatProducts - b.MntMeatProducts), 0)
      + coalesce((a.MntDairy - b.MntDairy) * (a.MntDairy - b.MntDairy), 0)
      + coalesce((a.MntSnacks - b.MntSnacks) * (a.MntSnacks - b.MntSnacks), 0)
      + coalesce((a.NumWebVisits - b.NumWebVisits) * (a.NumWebVisits - b.NumWebVisits), 0)
      + coalesce((a.NumStorePurchases - b.NumStorePurchases) * (a.NumStorePurchases - b.NumStorePurchases), 0)
      + coalesce((a.Complain - b.Complain) * (a.Complain - b.Complain), 0)
      + coalesce((a.Mar_st - b.Mar_st) * (a.Mar_st - b.Mar_st), 0)
      + coalesce((a.Edu - b.Edu) * (a.Edu - b.Edu), 0)
      + coalesce((a.Dt - b.Dt) * (a.Dt - b.Dt), 0) AS s,
    CAST(a.ID IS NOT NULL AND b.ID IS NOT NULL AS INTEGER)
      + CAST(a.Year_Birth IS NOT NULL AND b.Year_Birth IS NOT NULL AS INTEGER)
      + CAST(a.Income IS NOT NULL AND b.Income IS NOT NULL AS INTEGER)
      + CAST(a.Kidhome IS NOT NULL AND b.Kidhome IS NOT NULL AS INTEGER)
      + CAST(a.Teenhome IS NOT NULL AND b.Teenhome IS NOT NULL AS INTEGER)
      + CAST(a.Recency IS NOT NULL AND b.Recency IS NOT NULL AS INTEGER)
      + CAST(a.MntWines IS NOT NULL AND b.MntWines IS NOT NULL AS INTEGER)
      + CAST(a.MntMeatProducts IS NOT NULL AND b.MntMeatProducts IS NOT NULL AS INTEGER)
      + CAST(a.MntDairy IS NOT NULL AND b.MntDairy IS NOT NULL AS INTEGER)
      + CAST(a.MntSnacks IS NOT NULL AND b.MntSnacks IS NOT NULL AS INTEGER)
      + CAST(a.NumWebVisits IS NOT NULL AND b.NumWebVisits IS NOT NULL AS INTEGER)
      + CAST(a.NumStorePurchases IS NOT NULL AND b.NumStorePurchases IS NOT NULL AS INTEGER)
      + CAST(a.Complain IS NOT NULL AND b.Complain IS NOT NULL AS INTEGER)
      + CAST(a.Mar_st IS NOT NULL AND b.Mar_st IS NOT NULL AS INTEGER)
      + CAST(a.Edu IS NOT NULL AND b.Edu IS NOT NULL AS INTEGER)
      + CAST(a.Dt IS NOT NULL AND b.Dt IS NOT NULL AS INTEGER) AS c
  FROM receivers a, donors b
),
ranked AS (
  SELECT x.record_id AS rid, x.target, p.did, d.v AS donor_value,
         sqrt((16.0 / p.c) * p.s) AS distance,
         row_number() OVER (PARTITION BY x.record_id, x.target
                            ORDER BY sqrt((16.0 / p.c) * p.s), p.did) AS rnk
  FROM missing x
  JOIN pairs p ON p.rid = x.record_id
  JOIN present d ON d.record_id = p.did AND d.target = x.target
  WHERE p.c > 0
)
SELECT rid AS record_id, did AS donor_record_id, CAST(rnk AS INTEGER) AS rank, distance, donor_value
FROM ranked WHERE target = 'Income' AND rnk <= 10
