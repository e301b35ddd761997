-- Records equal in every column but record_id collapse to the smallest record_id.
SELECT min(record_id) AS record_id, ID, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain
FROM campaign_raw GROUP BY ID, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain
