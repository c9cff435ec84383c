-- Each route's part in the change of the system on-time rate from October to November 2023.
WITH base AS (
  SELECT r.RouteFareboxID,
         d.CalendarDate >= DATE '2023-11-01' AS is_now,
         f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS ok
  FROM timepoint_adherence f
  JOIN dim_date d ON f.DateKey = d.DateKey
  LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND d.CalendarDate >= DATE '2023-10-01' AND d.CalendarDate < DATE '2023-12-01'
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
totals AS (
  SELECT count(*) FILTER (WHERE NOT is_now)::DOUBLE AS np, count(*) FILTER (WHERE is_now)::DOUBLE AS nm,
         avg(ok::INT) FILTER (WHERE NOT is_now) AS rp, avg(ok::INT) FILTER (WHERE is_now) AS rm
  FROM base
),
routes AS (
  SELECT RouteFareboxID,
         count(*) FILTER (WHERE NOT is_now) AS departures_prev,
         count(*) FILTER (WHERE is_now) AS departures,
         avg(ok::INT) FILTER (WHERE NOT is_now) AS otp_prev,
         avg(ok::INT) FILTER (WHERE is_now) AS otp
  FROM base GROUP BY RouteFareboxID
)
SELECT RouteFareboxID, departures_prev, departures, otp_prev, otp,
       (departures / nm + departures_prev / np) * (coalesce(otp, otp_prev) - coalesce(otp_prev, otp)) / 2 AS rate_effect,
       (departures / nm - departures_prev / np)
         * (coalesce(otp, otp_prev) + coalesce(otp_prev, otp) - rm - rp) / 2 AS mix_effect
FROM routes, totals
WHERE np > 0 AND nm > 0
