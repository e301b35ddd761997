-- ID in [1, 1000] and Income in [0, 10000] become null; everything else is kept.
SELECT record_id,
  CASE WHEN ID BETWEEN 1 AND 1000 THEN NULL ELSE ID END AS ID,
  CASE WHEN Income BETWEEN 0 AND 10000 THEN NULL ELSE Income END AS Income
FROM campaign_raw
