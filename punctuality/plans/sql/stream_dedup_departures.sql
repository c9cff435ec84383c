-- Each (DepartureId, LoadedAt) version once.
SELECT DISTINCT * FROM timepoint_adherence
