-- Fact rows whose route key differs from their pattern's route key, per pair.
SELECT f.RouteKey AS fact_route_key, p.RouteKey AS pattern_route_key, count(*) AS rows
FROM timepoint_adherence f JOIN dim_pattern p ON f.PatternKey = p.PatternKey
WHERE f.RouteKey IS NOT NULL AND f.RouteKey <> p.RouteKey
GROUP BY 1, 2
