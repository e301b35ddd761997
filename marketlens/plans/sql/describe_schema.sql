-- Columns of the cleaned table with position and type.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
  (1, 'record_id', 'bigint'),
  (2, 'ID', 'double'),
  (3, 'Year_Birth', 'double'),
  (4, 'Income', 'double'),
  (5, 'Kidhome', 'double'),
  (6, 'Teenhome', 'double'),
  (7, 'Recency', 'double'),
  (8, 'MntWines', 'double'),
  (9, 'MntMeatProducts', 'double'),
  (10, 'MntDairy', 'double'),
  (11, 'MntSnacks', 'double'),
  (12, 'NumWebVisits', 'double'),
  (13, 'NumStorePurchases', 'double'),
  (14, 'Complain', 'double'),
  (15, 'Mar_st', 'double'),
  (16, 'Edu', 'double'),
  (17, 'Dt', 'double'),
  (18, 'KNN_INC', 'double'),
  (19, 'KNN_ID', 'double'),
  (20, 'KNN_DAIRY', 'double'),
  (21, 'KNN_STORE', 'double')
) AS t(position, column_name, data_type)
