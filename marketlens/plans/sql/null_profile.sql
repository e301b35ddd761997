-- Whether each column of the raw export holds any null.
SELECT coalesce(bool_or(record_id IS NULL), false) AS record_id,
  coalesce(bool_or(ID IS NULL), false) AS ID,
  coalesce(bool_or(Year_Birth IS NULL), false) AS Year_Birth,
  coalesce(bool_or(Education IS NULL), false) AS Education,
  coalesce(bool_or(Marital_Status IS NULL), false) AS Marital_Status,
  coalesce(bool_or(Income IS NULL), false) AS Income,
  coalesce(bool_or(Kidhome IS NULL), false) AS Kidhome,
  coalesce(bool_or(Teenhome IS NULL), false) AS Teenhome,
  coalesce(bool_or(Dt_Customer IS NULL), false) AS Dt_Customer,
  coalesce(bool_or(Recency IS NULL), false) AS Recency,
  coalesce(bool_or(MntWines IS NULL), false) AS MntWines,
  coalesce(bool_or(MntMeatProducts IS NULL), false) AS MntMeatProducts,
  coalesce(bool_or(MntDairy IS NULL), false) AS MntDairy,
  coalesce(bool_or(MntSnacks IS NULL), false) AS MntSnacks,
  coalesce(bool_or(NumWebVisits IS NULL), false) AS NumWebVisits,
  coalesce(bool_or(NumStorePurchases IS NULL), false) AS NumStorePurchases,
  coalesce(bool_or(Complain IS NULL), false) AS Complain
FROM campaign_raw
