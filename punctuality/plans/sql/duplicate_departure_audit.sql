-- Departures on more than one fact row: row count, versions, copies, load span, changed variance.
SELECT DepartureId, count(*) AS rows, count(DISTINCT LoadedAt) AS versions,
       count(*) - count(DISTINCT LoadedAt) AS exact_repeats,
       min(LoadedAt) AS first_loaded, max(LoadedAt) AS last_loaded,
       count(DISTINCT coalesce(CAST(DepartTimeVarianceSecs AS VARCHAR), 'null')) > 1 AS variance_changed
FROM timepoint_adherence
GROUP BY DepartureId HAVING count(*) > 1
