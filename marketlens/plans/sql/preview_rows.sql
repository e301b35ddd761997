-- The 20 records with the smallest record_id.
SELECT record_id, ID, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain FROM campaign_raw ORDER BY record_id LIMIT 20
