-- Sets of missing columns after masking; each is also counted in rows with further gaps.
WITH r AS (
  SELECT list_filter([
    CASE WHEN record_id IS NULL THEN 'record_id' END,
    CASE WHEN ID IS NULL OR ID BETWEEN 1 AND 1000 THEN 'ID' END,
    CASE WHEN Year_Birth IS NULL THEN 'Year_Birth' END,
    CASE WHEN Education IS NULL THEN 'Education' END,
    CASE WHEN Marital_Status IS NULL THEN 'Marital_Status' END,
    CASE WHEN Income IS NULL OR isnan(Income) OR Income BETWEEN 0 AND 10000 THEN 'Income' END,
    CASE WHEN Kidhome IS NULL THEN 'Kidhome' END,
    CASE WHEN Teenhome IS NULL THEN 'Teenhome' END,
    CASE WHEN Dt_Customer IS NULL THEN 'Dt_Customer' END,
    CASE WHEN Recency IS NULL THEN 'Recency' END,
    CASE WHEN MntWines IS NULL THEN 'MntWines' END,
    CASE WHEN MntMeatProducts IS NULL THEN 'MntMeatProducts' END,
    CASE WHEN MntDairy IS NULL THEN 'MntDairy' END,
    CASE WHEN MntSnacks IS NULL THEN 'MntSnacks' END,
    CASE WHEN NumWebVisits IS NULL THEN 'NumWebVisits' END,
    CASE WHEN NumStorePurchases IS NULL THEN 'NumStorePurchases' END,
    CASE WHEN Complain IS NULL THEN 'Complain' END
  ], lambda x: x IS NOT NULL) AS gaps FROM campaign_raw
),
p AS (SELECT gaps, count(*) AS n FROM r WHERE len(gaps) > 0 GROUP BY gaps)
SELECT array_to_string(a.gaps, '+') AS pattern, CAST(len(a.gaps) AS INTEGER) AS n_columns, a.n AS n_exact,
  CAST(sum(b.n) AS BIGINT) AS n_at_least
FROM p a JOIN p b ON list_has_all(b.gaps, a.gaps) GROUP BY a.gaps, a.n
