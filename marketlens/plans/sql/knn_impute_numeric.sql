-- The raw export's 13 numeric columns filled by 10-nearest-neighbour means,
-- without label indexing or masking (p = 13).
WITH m AS (
  SELECT r.record_id,
    CAST(r.ID AS DOUBLE) AS ID,
    CAST(r.Year_Birth AS DOUBLE) AS Year_Birth,
    CAST(r.Income AS DOUBLE) AS Income,
    CAST(r.Kidhome AS DOUBLE) AS Kidhome,
    CAST(r.Teenhome AS DOUBLE) AS Teenhome,
    CAST(r.Recency AS DOUBLE) AS Recency,
    CAST(r.MntWines AS DOUBLE) AS MntWines,
    CAST(r.MntMeatProducts AS DOUBLE) AS MntMeatProducts,
    CAST(r.MntDairy AS DOUBLE) AS MntDairy,
    CAST(r.MntSnacks AS DOUBLE) AS MntSnacks,
    CAST(r.NumWebVisits AS DOUBLE) AS NumWebVisits,
    CAST(r.NumStorePurchases AS DOUBLE) AS NumStorePurchases,
    CAST(r.Complain AS DOUBLE) AS Complain
  FROM campaign_raw r
),
donors AS (SELECT * FROM m WHERE true),
receivers AS (SELECT * FROM m WHERE ID IS NULL OR Year_Birth IS NULL OR Income IS NULL OR Kidhome IS NULL OR Teenhome IS NULL OR Recency IS NULL OR MntWines IS NULL OR MntMeatProducts IS NULL OR MntDairy IS NULL OR MntSnacks IS NULL OR NumWebVisits IS NULL OR NumStorePurchases IS NULL OR Complain IS NULL),
missing AS (
  SELECT record_id, target
  FROM (SELECT record_id, ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain FROM receivers)
  UNPIVOT INCLUDE NULLS (v FOR target IN (ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain))
  WHERE v IS NULL
),
present AS (
  SELECT record_id, target, v
  FROM (SELECT record_id, ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain FROM donors)
  UNPIVOT (v FOR target IN (ID, Year_Birth, Income, Kidhome, Teenhome, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain))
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
      + coalesce((a.Complain - b.Complain) * (a.Complain - b.Complain), 0) AS s,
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
      + CAST(a.Complain IS NOT NULL AND b.Complain IS NOT NULL AS INTEGER) AS c
  FROM receivers a, donors b
),
ranked AS (
  SELECT x.record_id AS rid, x.target, p.did, d.v AS donor_value,
         sqrt((13.0 / p.c) * p.s) AS distance,
         row_number() OVER (PARTITION BY x.record_id, x.target
                            ORDER BY sqrt((13.0 / p.c) * p.s), p.did) AS rnk
  FROM missing x
  JOIN pairs p ON p.rid = x.record_id
  JOIN present d ON d.record_id = p.did AND d.target = x.target
  WHERE p.c > 0
),
f AS (
  SELECT rid AS record_id,
    avg(CASE WHEN target = 'ID' THEN donor_value END) AS ID,
    avg(CASE WHEN target = 'Year_Birth' THEN donor_value END) AS Year_Birth,
    avg(CASE WHEN target = 'Income' THEN donor_value END) AS Income,
    avg(CASE WHEN target = 'Kidhome' THEN donor_value END) AS Kidhome,
    avg(CASE WHEN target = 'Teenhome' THEN donor_value END) AS Teenhome,
    avg(CASE WHEN target = 'Recency' THEN donor_value END) AS Recency,
    avg(CASE WHEN target = 'MntWines' THEN donor_value END) AS MntWines,
    avg(CASE WHEN target = 'MntMeatProducts' THEN donor_value END) AS MntMeatProducts,
    avg(CASE WHEN target = 'MntDairy' THEN donor_value END) AS MntDairy,
    avg(CASE WHEN target = 'MntSnacks' THEN donor_value END) AS MntSnacks,
    avg(CASE WHEN target = 'NumWebVisits' THEN donor_value END) AS NumWebVisits,
    avg(CASE WHEN target = 'NumStorePurchases' THEN donor_value END) AS NumStorePurchases,
    avg(CASE WHEN target = 'Complain' THEN donor_value END) AS Complain
  FROM ranked WHERE rnk <= 10 GROUP BY rid
),
mean AS (SELECT avg(ID) AS ID, avg(Year_Birth) AS Year_Birth, avg(Income) AS Income, avg(Kidhome) AS Kidhome, avg(Teenhome) AS Teenhome, avg(Recency) AS Recency, avg(MntWines) AS MntWines, avg(MntMeatProducts) AS MntMeatProducts, avg(MntDairy) AS MntDairy, avg(MntSnacks) AS MntSnacks, avg(NumWebVisits) AS NumWebVisits, avg(NumStorePurchases) AS NumStorePurchases, avg(Complain) AS Complain FROM donors)
SELECT m.record_id,
  coalesce(m.ID, f.ID, mean.ID) AS ID,
  coalesce(m.Year_Birth, f.Year_Birth, mean.Year_Birth) AS Year_Birth,
  coalesce(m.Income, f.Income, mean.Income) AS Income,
  coalesce(m.Kidhome, f.Kidhome, mean.Kidhome) AS Kidhome,
  coalesce(m.Teenhome, f.Teenhome, mean.Teenhome) AS Teenhome,
  coalesce(m.Recency, f.Recency, mean.Recency) AS Recency,
  coalesce(m.MntWines, f.MntWines, mean.MntWines) AS MntWines,
  coalesce(m.MntMeatProducts, f.MntMeatProducts, mean.MntMeatProducts) AS MntMeatProducts,
  coalesce(m.MntDairy, f.MntDairy, mean.MntDairy) AS MntDairy,
  coalesce(m.MntSnacks, f.MntSnacks, mean.MntSnacks) AS MntSnacks,
  coalesce(m.NumWebVisits, f.NumWebVisits, mean.NumWebVisits) AS NumWebVisits,
  coalesce(m.NumStorePurchases, f.NumStorePurchases, mean.NumStorePurchases) AS NumStorePurchases,
  coalesce(m.Complain, f.Complain, mean.Complain) AS Complain
FROM m LEFT JOIN f ON f.record_id = m.record_id CROSS JOIN mean
