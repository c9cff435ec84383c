-- Fact rows whose pattern is in service.
SELECT * FROM timepoint_adherence WHERE PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
