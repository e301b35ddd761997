-- Files whose whole lists of numbered lines are equal.
WITH f AS (
  SELECT file_name, count(*) AS n_lines, list({'n': line_no, 'l': line} ORDER BY line_no) AS content
  FROM export_lines GROUP BY file_name
)
SELECT file_name, n_lines, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS same_as FROM f
