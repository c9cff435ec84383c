-- Fact rows whose observed time is a second or more from scheduled time plus variance.
WITH g AS (
  SELECT DepartureId, LoadedAt, DepartTimeVarianceSecs,
         epoch_us(ObservedDepartTime) - epoch_us(ScheduledDepartTime + to_seconds(DepartTimeVarianceSecs)) AS gap_us
  FROM timepoint_adherence
  WHERE DepartTimeVarianceSecs IS NOT NULL AND ObservedDepartTime IS NOT NULL
)
SELECT DepartureId, LoadedAt, DepartTimeVarianceSecs, CAST(trunc(gap_us / 1000000.0) AS BIGINT) AS gap_secs
FROM g WHERE abs(gap_us) >= 1000000
