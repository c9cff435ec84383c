-- On-time rates of changed routes in the 56 days before and after their latest change, net of unchanged routes.
WITH starts AS (
  SELECT RouteFareboxID, count(DISTINCT EffectiveFrom) AS n, max(EffectiveFrom) AS change_date
  FROM dim_route WHERE RouteFareboxID IS NOT NULL GROUP BY RouteFareboxID
),
base AS (
  SELECT r.RouteFareboxID, s.n > 1 AS changed, d.CalendarDate,
         (f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300)::INT AS ok
  FROM timepoint_adherence f
  JOIN dim_date d ON f.DateKey = d.DateKey
  JOIN dim_route r ON f.RouteKey = r.RouteKey
  JOIN starts s ON r.RouteFareboxID = s.RouteFareboxID
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
own AS (
  SELECT s.RouteFareboxID, s.change_date,
         count(b.ok) FILTER (WHERE b.CalendarDate < s.change_date) AS departures_before,
         count(b.ok) FILTER (WHERE b.CalendarDate >= s.change_date) AS departures_after,
         avg(b.ok) FILTER (WHERE b.CalendarDate < s.change_date) AS otp_before,
         avg(b.ok) FILTER (WHERE b.CalendarDate >= s.change_date) AS otp_after
  FROM starts s LEFT JOIN base b ON b.RouteFareboxID = s.RouteFareboxID
    AND b.CalendarDate >= s.change_date - 56 AND b.CalendarDate < s.change_date + 56
  WHERE s.n > 1 GROUP BY ALL
),
others AS (
  SELECT c.change_date,
         avg(b.ok) FILTER (WHERE b.CalendarDate >= c.change_date)
           - avg(b.ok) FILTER (WHERE b.CalendarDate < c.change_date) AS others_change
  FROM (SELECT DISTINCT change_date FROM starts WHERE n > 1) c
  LEFT JOIN base b ON NOT b.changed AND b.CalendarDate >= c.change_date - 56 AND b.CalendarDate < c.change_date + 56
  GROUP BY c.change_date
)
SELECT RouteFareboxID, change_date, departures_before, departures_after, otp_before, otp_after, others_change,
       otp_after - otp_before - others_change AS net_change
FROM own JOIN others USING (change_date)
