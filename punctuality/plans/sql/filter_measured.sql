-- Fact rows with a measured variance.
SELECT * FROM timepoint_adherence WHERE DepartTimeVarianceSecs IS NOT NULL
