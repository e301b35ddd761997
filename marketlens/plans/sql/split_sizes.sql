-- Training and test counts of the splits (0.8, 80), (0.7, 80) and (0.8, 50).
SELECT weight, seed, split, count(*) AS n_rows FROM (
  SELECT CAST(0.8 AS DOUBLE) AS weight, CAST(80 AS INTEGER) AS seed,
    CASE WHEN CAST(('0x' || substr(md5('80:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM campaign_raw
  UNION ALL
  SELECT CAST(0.7 AS DOUBLE) AS weight, CAST(80 AS INTEGER) AS seed,
    CASE WHEN CAST(('0x' || substr(md5('80:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM campaign_raw
  UNION ALL
  SELECT CAST(0.8 AS DOUBLE) AS weight, CAST(50 AS INTEGER) AS seed,
    CASE WHEN CAST(('0x' || substr(md5('50:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM campaign_raw
) GROUP BY weight, seed, split
