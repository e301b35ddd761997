-- Customer numbers on two or more records, with their distinct versions.
WITH v AS (SELECT ID, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain, count(*) AS copies FROM campaign_raw GROUP BY ALL)
SELECT ID, CAST(sum(copies) AS BIGINT) AS n_records, count(*) AS n_versions FROM v GROUP BY ID HAVING sum(copies) >= 2
