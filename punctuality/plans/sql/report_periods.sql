-- For every calendar day as run date: calendar report months and the two day-offset rules.
SELECT CalendarDate AS as_of,
       (date_trunc('month', CalendarDate) - INTERVAL 1 MONTH)::DATE AS report_start,
       date_trunc('month', CalendarDate)::DATE AS report_end,
       (date_trunc('month', CalendarDate) - INTERVAL 2 MONTH)::DATE AS earlier_start,
       date_trunc('month', CalendarDate - INTERVAL 60 DAY)::DATE AS a_earlier,
       date_trunc('month', CalendarDate - INTERVAL 30 DAY)::DATE AS a_start,
       date_trunc('month', CalendarDate)::DATE AS a_end,
       date_trunc('month', CalendarDate - INTERVAL 60 DAY)::DATE AS b_earlier,
       date_trunc('month', CalendarDate - INTERVAL 59 DAY)::DATE AS b_start,
       date_trunc('month', CalendarDate - INTERVAL 31 DAY)::DATE AS b_end
FROM dim_date
