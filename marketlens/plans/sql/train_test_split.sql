-- Keyed split (0.8, 80): train when the md5 unit hash of '80:record_id' is below 0.8.
SELECT record_id, CASE WHEN CAST(('0x' || substr(md5('80:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM campaign_raw
