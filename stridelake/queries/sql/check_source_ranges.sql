SELECT 'run_laps.distance_m' AS subject, athlete_id, activity_id, 0 AS item_number, distance_m AS found_value
FROM stage_activities WHERE distance_m NOT BETWEEN 0 AND 50000
UNION ALL
SELECT 'km_splits.pace', athlete_id, activity_id, split_number, pace_s_per_unit
FROM stage_splits WHERE split_unit = 'km' AND distance_m >= 500 AND round(pace_s_per_unit, 9) NOT BETWEEN 120 AND 1200
UNION ALL
SELECT 'sensor_samples.heart_rate', athlete_id, activity_id, elapsed_s, heart_rate_bpm
FROM stage_samples WHERE heart_rate_bpm NOT BETWEEN 40 AND 220
