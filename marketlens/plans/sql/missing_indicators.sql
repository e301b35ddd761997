-- 0/1 flags of the cells missing after masking, bound to columns by name.
SELECT record_id,
  CAST(Income IS NULL OR Income BETWEEN 0 AND 10000 AS DOUBLE) AS KNN_INC,
  CAST(ID IS NULL OR ID BETWEEN 1 AND 1000 AS DOUBLE) AS KNN_ID,
  CAST(MntDairy IS NULL AS DOUBLE) AS KNN_DAIRY,
  CAST(NumStorePurchases IS NULL AS DOUBLE) AS KNN_STORE
FROM campaign_raw
