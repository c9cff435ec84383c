-- Fact rows of November 2023 with their pattern's name and deadhead flag.
SELECT f.* EXCLUDE (CoordinateList, TimepointGeom), p.PatternName, p.DeadheadInd
FROM timepoint_adherence f LEFT JOIN dim_pattern p ON f.PatternKey = p.PatternKey
WHERE f.DateKey IN (SELECT DateKey FROM dim_date WHERE CalendarDate >= DATE '2023-11-01' AND CalendarDate < DATE '2023-12-01')
