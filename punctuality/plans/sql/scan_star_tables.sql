-- One row per column of the five tables: the table's rows, and those in which the column has a value.
SELECT 'timepoint_adherence' AS table_name, column_name, (SELECT count(*) FROM timepoint_adherence) AS table_rows, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS "\1" FROM timepoint_adherence) ON COLUMNS(*) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'dim_date' AS table_name, column_name, (SELECT count(*) FROM dim_date) AS table_rows, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS "\1" FROM dim_date) ON COLUMNS(*) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'dim_pattern' AS table_name, column_name, (SELECT count(*) FROM dim_pattern) AS table_rows, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS "\1" FROM dim_pattern) ON COLUMNS(*) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'dim_user' AS table_name, column_name, (SELECT count(*) FROM dim_user) AS table_rows, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS "\1" FROM dim_user) ON COLUMNS(*) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'dim_route' AS table_name, column_name, (SELECT count(*) FROM dim_route) AS table_rows, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS "\1" FROM dim_route) ON COLUMNS(*) INTO NAME column_name VALUE filled)
