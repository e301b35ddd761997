-- The export's label dictionaries, followed by the labels that changes bring, in order of arrival.
WITH old AS (
  SELECT column_name, label, count(*) AS n
  FROM (UNPIVOT (SELECT Education, Marital_Status, Dt_Customer FROM campaign_raw)
        ON Education, Marital_Status, Dt_Customer INTO NAME column_name VALUE label)
  GROUP BY ALL
),
arrived AS (
  SELECT column_name, label, min((received_at, change_id)) AS first_change
  FROM (UNPIVOT (SELECT received_at, change_id, Education, Marital_Status, Dt_Customer
                 FROM campaign_updates WHERE lower(trim(op)) = 'upsert')
        ON Education, Marital_Status, Dt_Customer INTO NAME column_name VALUE label)
  GROUP BY ALL
),
every_label AS (
  SELECT column_name, label, n, NULL AS first_change FROM old
  UNION ALL
  SELECT column_name, label, 0, first_change FROM arrived ANTI JOIN old USING (column_name, label)
)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, first_change, label) - 1
            AS INTEGER) AS label_index,
       first_change[1] AS first_seen
FROM every_label
