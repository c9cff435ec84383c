-- Fact rows dated in October or November 2023, without geometry.
SELECT f.* EXCLUDE (CoordinateList, TimepointGeom) FROM timepoint_adherence f
WHERE f.DateKey IN (SELECT DateKey FROM dim_date WHERE CalendarDate >= DATE '2023-10-01' AND CalendarDate < DATE '2023-12-01')
