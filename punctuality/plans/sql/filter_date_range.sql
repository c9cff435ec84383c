-- Calendar rows of November 2023, end exclusive.
SELECT * FROM dim_date WHERE CalendarDate >= DATE '2023-11-01' AND CalendarDate < DATE '2023-12-01'
