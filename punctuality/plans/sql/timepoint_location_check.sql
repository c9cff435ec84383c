-- Distance between each timepoint's stated location and the mean of the recorded vehicle positions.
WITH latest AS (
  SELECT DepartureId, TimepointGeom, CoordinateList FROM timepoint_adherence
  QUALIFY row_number() OVER (PARTITION BY DepartureId ORDER BY LoadedAt DESC) = 1
),
pieces AS (
  SELECT DepartureId, TimepointGeom, unnest(string_split(CoordinateList, ',')) AS piece
  FROM latest
  WHERE regexp_full_match(TimepointGeom, 'POINT \([+-]?(\d+\.?\d*|\.\d+) [+-]?(\d+\.?\d*|\.\d+)\)')
),
positions AS (
  SELECT DepartureId, TimepointGeom,
         regexp_extract(piece, '^\s*(\S+)\s+(\S+)\s*$', 1)::DOUBLE AS lon,
         regexp_extract(piece, '^\s*(\S+)\s+(\S+)\s*$', 2)::DOUBLE AS lat
  FROM pieces
  WHERE regexp_full_match(piece, '\s*[+-]?(\d+\.?\d*|\.\d+)\s+[+-]?(\d+\.?\d*|\.\d+)\s*')
),
means AS (
  SELECT TimepointGeom, count(DISTINCT DepartureId) AS departures, count(*) AS positions,
         avg(lon) AS mean_lon, avg(lat) AS mean_lat,
         regexp_extract(TimepointGeom, '\((\S+) (\S+)\)', 1)::DOUBLE AS lon,
         regexp_extract(TimepointGeom, '\((\S+) (\S+)\)', 2)::DOUBLE AS lat
  FROM positions GROUP BY TimepointGeom
)
SELECT TimepointGeom, departures, positions, mean_lon, mean_lat,
       2 * 6371000 * asin(least(1, sqrt(sin(radians(mean_lat - lat) / 2) ** 2
         + cos(radians(lat)) * cos(radians(mean_lat)) * sin(radians(mean_lon - lon) / 2) ** 2))) AS offset_m
FROM means
