-- Pairs of trips that are credited to one badge at overlapping times.
WITH spans AS (
  SELECT regexp_replace(u.LogonID, '^\s+|\s+$', '', 'g') AS logon, f.TripKey,
         min(f.ScheduledDepartTime) AS first_at, max(f.ScheduledDepartTime) AS last_at
  FROM timepoint_adherence f JOIN dim_user u ON f.UserKey = u.UserKey
  GROUP BY ALL
)
SELECT a.logon, a.TripKey AS trip_1, b.TripKey AS trip_2,
       greatest(a.first_at, b.first_at) AS overlap_start, least(a.last_at, b.last_at) AS overlap_end
FROM spans a JOIN spans b ON a.logon = b.logon AND a.TripKey < b.TripKey
WHERE a.logon <> '' AND greatest(a.first_at, b.first_at) < least(a.last_at, b.last_at)
