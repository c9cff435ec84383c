-- Raw fact rows per calendar day from 2023-07-01 to 2023-12-31, zero for empty days.
WITH days AS (
  SELECT DateKey, CalendarDate FROM dim_date
  WHERE CalendarDate >= DATE '2023-07-01' AND CalendarDate < DATE '2024-01-01'
),
n AS (SELECT DateKey, count(*) AS n FROM timepoint_adherence GROUP BY DateKey)
SELECT d.CalendarDate, coalesce(n.n, 0) AS n
FROM days d LEFT JOIN n ON d.DateKey = n.DateKey
ORDER BY d.CalendarDate
