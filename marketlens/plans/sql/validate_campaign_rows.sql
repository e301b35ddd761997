-- One row per record and broken rule.
SELECT record_id, 'label_missing' AS rule FROM campaign_raw
  WHERE Education IS NULL OR Marital_Status IS NULL OR Dt_Customer IS NULL
UNION ALL SELECT record_id, 'income_missing' FROM campaign_raw WHERE Income IS NULL
UNION ALL SELECT record_id, 'income_masked' FROM campaign_raw WHERE Income BETWEEN 0 AND 10000
UNION ALL SELECT record_id, 'id_masked' FROM campaign_raw WHERE ID BETWEEN 1 AND 1000
