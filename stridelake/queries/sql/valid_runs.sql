SELECT *, CAST(round(distance_m / 10) AS BIGINT) * 0.01 AS km
FROM stage_activities
WHERE distance_m >= 200
