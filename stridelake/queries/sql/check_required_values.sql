WITH day_types AS (
    SELECT 'nutrition_dailies.day_type' AS subject, athlete_id, log_date::VARCHAR AS row_key, day_type
    FROM stage_dailies
    UNION ALL SELECT 'nutrition_goals.day_type', athlete_id, goal_id, day_type FROM goal_history
)
SELECT subject, athlete_id, row_key, if(day_type IS NULL, 'missing', 'not_accepted') AS problem, day_type AS found_value
FROM day_types WHERE (day_type IN ('Rest', 'Run Only', 'Lift Only', 'Lift + Run')) IS NOT TRUE
UNION ALL
SELECT 'run_laps.distance_m', athlete_id, activity_id::VARCHAR, 'missing', NULL
FROM stage_activities WHERE distance_m IS NULL
UNION ALL
SELECT 'nutrition_dailies.calories', athlete_id, log_date::VARCHAR, 'missing', NULL
FROM stage_dailies WHERE calories IS NULL
