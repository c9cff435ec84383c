-- Fact rows whose unknown keys take the only valid value that their trip has.
WITH tagged AS (
  SELECT f.*, d.DateKey AS d, p.PatternKey AS p, r.RouteKey AS r, u.UserKey AS u
  FROM timepoint_adherence f
  LEFT JOIN dim_date d ON f.DateKey = d.DateKey
  LEFT JOIN dim_pattern p ON f.PatternKey = p.PatternKey
  LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey
  LEFT JOIN dim_user u ON f.UserKey = u.UserKey
), trip AS (
  SELECT TripKey, CASE WHEN count(DISTINCT d) = 1 THEN min(d) END AS d1, CASE WHEN count(DISTINCT p) = 1 THEN min(p) END AS p1,
         CASE WHEN count(DISTINCT r) = 1 THEN min(r) END AS r1, CASE WHEN count(DISTINCT u) = 1 THEN min(u) END AS u1
  FROM tagged GROUP BY TripKey
)
SELECT DepartureId, LoadedAt, coalesce(d, d1, DateKey) AS DateKey, coalesce(p, p1, PatternKey) AS PatternKey,
       coalesce(r, r1, RouteKey) AS RouteKey, coalesce(u, u1, UserKey) AS UserKey,
       list_filter([CASE WHEN d IS NULL AND d1 IS NOT NULL THEN 'DateKey' END, CASE WHEN p IS NULL AND p1 IS NOT NULL THEN 'PatternKey' END,
                    CASE WHEN r IS NULL AND r1 IS NOT NULL THEN 'RouteKey' END, CASE WHEN u IS NULL AND u1 IS NOT NULL THEN 'UserKey' END],
                   lambda x: x IS NOT NULL) AS repaired
FROM tagged JOIN trip USING (TripKey)
