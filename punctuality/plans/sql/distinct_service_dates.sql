-- Calendar days that have at least one fact row, ascending.
SELECT DISTINCT d.CalendarDate
FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
ORDER BY 1
