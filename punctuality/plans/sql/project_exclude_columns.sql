-- The fact without the raw positions and the timepoint location.
SELECT * EXCLUDE (CoordinateList, TimepointGeom) FROM timepoint_adherence
