-- Fact rows dated in November 2023.
SELECT f.* FROM timepoint_adherence f
WHERE f.DateKey IN (SELECT DateKey FROM dim_date WHERE CalendarDate >= DATE '2023-11-01' AND CalendarDate < DATE '2023-12-01')
