-- Each label gives way to the most frequent one of the same folded form; dates are read in three forms.
WITH labels AS (
  SELECT 'Education' AS column_name, Education AS label, count(*) AS n FROM campaign_raw GROUP BY 2
  UNION ALL SELECT 'Marital_Status', Marital_Status, count(*) FROM campaign_raw GROUP BY 2
), standard AS (
  SELECT column_name, label, first_value(label) OVER (
    PARTITION BY column_name,
      lower(trim(label, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)))
    ORDER BY n DESC, label) AS standard
  FROM labels
), dates AS (
  SELECT record_id,
    trim(Dt_Customer, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS t
  FROM campaign_raw
)
SELECT record_id, ID, Year_Birth, e.standard AS Education, m.standard AS Marital_Status, Income,
  Kidhome, Teenhome,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t AS DATE)
    WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}')
    THEN try_cast(t[7:10] || '-' || t[4:5] || '-' || t[1:2] AS DATE) END AS Dt_Customer,
  Recency, MntWines, MntMeatProducts, MntDairy, MntSnacks, NumWebVisits, NumStorePurchases, Complain
FROM campaign_raw
JOIN dates USING (record_id)
LEFT JOIN standard e ON e.column_name = 'Education' AND e.label = Education
LEFT JOIN standard m ON m.column_name = 'Marital_Status' AND m.label = Marital_Status
