-- Per month and key column: rows, null keys and keys naming no dimension row.
WITH f AS (
  SELECT f.*, date_trunc('month', d.CalendarDate)::DATE AS month
  FROM timepoint_adherence f LEFT JOIN dim_date d ON f.DateKey = d.DateKey
),
keys AS (
  SELECT month, 'DateKey' AS key_column, DateKey AS key,
         DateKey IN (SELECT DateKey FROM dim_date) AS known FROM f
  UNION ALL
  SELECT month, 'PatternKey', PatternKey, PatternKey IN (SELECT PatternKey FROM dim_pattern) FROM f
  UNION ALL
  SELECT month, 'RouteKey', RouteKey, RouteKey IN (SELECT RouteKey FROM dim_route) FROM f
  UNION ALL
  SELECT month, 'UserKey', UserKey, UserKey IN (SELECT UserKey FROM dim_user) FROM f
)
SELECT month, key_column, count(*) AS rows,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT known) AS unmatched_keys
FROM keys GROUP BY 1, 2
