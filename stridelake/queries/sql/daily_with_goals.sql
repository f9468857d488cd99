WITH chosen AS (
    SELECT d.*, (
        SELECT arg_max(goal_id, valid_from) FROM goal_history g
        WHERE g.athlete_id = d.athlete_id AND g.day_type = d.day_type
            AND d.log_date BETWEEN valid_from AND coalesce(valid_to - 1, d.log_date)) AS goal_id
    FROM stage_dailies d
)
SELECT chosen.*, calories_goal, protein_g_goal, carbs_g_goal, fat_g_goal
FROM chosen LEFT JOIN goal_history USING (athlete_id, goal_id)
