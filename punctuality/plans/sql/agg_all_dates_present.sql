-- Whether every calendar day of November 2023 has fact rows.
WITH days AS (
  SELECT DateKey FROM dim_date WHERE CalendarDate >= DATE '2023-11-01' AND CalendarDate < DATE '2023-12-01'
)
SELECT DATE '2023-11-01' AS month,
       count(*) FILTER (WHERE DateKey IN (SELECT DateKey FROM timepoint_adherence WHERE DateKey IS NOT NULL)) = count(*)
       AND count(*) FILTER (WHERE DateKey IN (SELECT DateKey FROM timepoint_adherence WHERE DateKey IS NOT NULL)) > 0 AS complete
FROM days
