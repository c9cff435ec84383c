-- Badges on several operator records, and labels on several badges (badges trimmed of blanks).
WITH u AS (
  SELECT UserKey, UserReportLabel, regexp_replace(LogonID, '^\s+|\s+$', '', 'g') AS badge
  FROM dim_user WHERE LogonID IS NOT NULL
)
SELECT 'badge_many_records' AS kind, badge AS value, list_sort(list(DISTINCT UserKey)) AS user_keys
FROM u GROUP BY badge HAVING count(DISTINCT UserKey) >= 2
UNION ALL
SELECT 'label_many_badges', UserReportLabel, list_sort(list(DISTINCT UserKey))
FROM u WHERE UserReportLabel IS NOT NULL GROUP BY UserReportLabel HAVING count(DISTINCT badge) >= 2
