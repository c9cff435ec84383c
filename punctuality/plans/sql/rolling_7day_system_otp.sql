-- Daily on-time rate and the trailing seven-day pooled rate, July to December 2023.
WITH base AS (
  SELECT f.*, d.CalendarDate, d.DayName, d.ServiceType,
         date_trunc('month', d.CalendarDate)::DATE AS period,
         f.DepartTimeVarianceSecs <= -60 AS is_early,
         f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS is_on_time,
         f.DepartTimeVarianceSecs >= 300 AS is_late
  FROM timepoint_adherence f
  JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
daily AS (
  SELECT d.CalendarDate, count(b.DateKey) AS departures,
         count(b.DateKey) FILTER (WHERE b.is_on_time) AS on_time
  FROM dim_date d LEFT JOIN base b ON b.DateKey = d.DateKey
  WHERE d.CalendarDate >= DATE '2023-06-25' AND d.CalendarDate < DATE '2024-01-01'
  GROUP BY 1
),
rolled AS (
  SELECT CalendarDate, departures, on_time,
         on_time::DOUBLE / nullif(departures, 0) AS daily_rate,
         (sum(on_time) OVER w)::DOUBLE / nullif(sum(departures) OVER w, 0) AS rate_7d
  FROM daily
  WINDOW w AS (ORDER BY CalendarDate RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT * FROM rolled WHERE CalendarDate >= DATE '2023-07-01' ORDER BY CalendarDate
