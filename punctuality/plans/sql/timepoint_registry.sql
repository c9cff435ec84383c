-- One identity per physical timepoint: locations within 50 m of each other, or linked by a chain of such pairs.
WITH RECURSIVE stops AS (
  SELECT DISTINCT f.TimepointGeom, r.RouteFareboxID,
         radians(regexp_extract(f.TimepointGeom, '\((\S+) ', 1)::DOUBLE) AS lon,
         radians(regexp_extract(f.TimepointGeom, ' (\S+)\)$', 1)::DOUBLE) AS lat
  FROM timepoint_adherence f LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey
  WHERE regexp_full_match(f.TimepointGeom, 'POINT \([+-]?(\d+\.?\d*|\.\d+) [+-]?(\d+\.?\d*|\.\d+)\)')
),
places AS (SELECT DISTINCT TimepointGeom AS g, lon, lat FROM stops),
near AS (
  SELECT a.g AS a, b.g AS b FROM places a JOIN places b
  ON abs(a.lat - b.lat) < 1e-5
  WHERE 2 * 6371000 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 50
),
reached AS (
  SELECT a, b FROM near
  UNION
  SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a
),
named AS (SELECT a AS g, min(b) AS timepoint FROM reached GROUP BY a),
timepoints AS (
  SELECT n.timepoint, count(DISTINCT n.g) AS locations,
         coalesce(list_sort(list(DISTINCT s.RouteFareboxID) FILTER (WHERE s.RouteFareboxID IS NOT NULL)), []) AS routes
  FROM named n JOIN stops s ON s.TimepointGeom = n.g GROUP BY n.timepoint
)
SELECT n.g AS TimepointGeom, n.timepoint, t.locations, t.routes FROM named n JOIN timepoints t USING (timepoint)
