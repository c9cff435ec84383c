-- One row per departure: its latest loaded version.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY DepartureId ORDER BY LoadedAt DESC) AS rn
  FROM timepoint_adherence) WHERE rn = 1
