-- Days of July to December 2023 with fewer than half the median rows of their month and service type.
WITH days AS (
  SELECT DateKey, CalendarDate, ServiceType, date_trunc('month', CalendarDate) AS month FROM dim_date
  WHERE CalendarDate >= DATE '2023-07-01' AND CalendarDate < DATE '2024-01-01'
),
daily AS (
  SELECT d.CalendarDate, d.ServiceType, d.month, count(f.DateKey) AS n
  FROM days d LEFT JOIN timepoint_adherence f ON f.DateKey = d.DateKey
  GROUP BY 1, 2, 3
),
ref AS (SELECT month, ServiceType, median(n)::DOUBLE AS reference FROM daily GROUP BY 1, 2)
SELECT d.CalendarDate, d.ServiceType, d.n, r.reference
FROM daily d JOIN ref r USING (month, ServiceType)
WHERE d.n < 0.5 * r.reference
