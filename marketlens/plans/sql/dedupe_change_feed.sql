-- One row per change_id (copies of a change are identical).
SELECT DISTINCT change_id, ID, op, changed_at, received_at, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain FROM campaign_updates
