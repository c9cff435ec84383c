-- Fact rows with required fields and a known day, unchanged, with their service month.
SELECT f.*, date_trunc('month', d.CalendarDate)::DATE AS ServiceMonth
FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
WHERE f.DepartureId IS NOT NULL AND f.ScheduledDepartTime IS NOT NULL AND f.LoadedAt IS NOT NULL
