-- Missing shares, and the largest gap between the two cumulative distributions of each feature.
WITH ranks AS (
  SELECT Marital_Status, row_number() OVER (ORDER BY count(*) DESC, Marital_Status) - 1 AS Mar_st
  FROM campaign_raw GROUP BY 1
), customers AS (
  SELECT true AS old, Marital_Status, Kidhome, Teenhome, Income, MntWines, MntMeatProducts FROM campaign_raw
  UNION ALL
  SELECT false, Marital_Status, Kidhome, Teenhome, Income, MntWines, MntMeatProducts FROM prospects
), cells AS (
  SELECT old, unnest(['Kidhome', 'Teenhome', 'Income', 'Mar_st', 'MntWines', 'MntMeatProducts']) AS feature,
    unnest([Kidhome::DOUBLE, Teenhome::DOUBLE, CASE WHEN NOT isnan(Income) THEN Income END,
      Mar_st::DOUBLE, MntWines::DOUBLE, MntMeatProducts::DOUBLE]) AS value
  FROM customers LEFT JOIN ranks USING (Marital_Status)
), reached AS (
  SELECT feature, value,
    count(*) FILTER (old) OVER (PARTITION BY feature ORDER BY value) AS n_old,
    count(*) FILTER (NOT old) OVER (PARTITION BY feature ORDER BY value) AS n_new
  FROM cells WHERE value IS NOT NULL
), gaps AS (
  SELECT feature, max(abs(n_old / total_old - n_new / total_new)) AS distance
  FROM reached JOIN (SELECT feature, max(n_old) AS total_old, max(n_new) AS total_new
                     FROM reached GROUP BY 1) USING (feature)
  GROUP BY 1
)
SELECT feature, avg((value IS NULL)::INT) FILTER (old) AS missing_export,
  avg((value IS NULL)::INT) FILTER (NOT old) AS missing_prospects, any_value(distance) AS distance
FROM cells LEFT JOIN gaps USING (feature) GROUP BY 1
