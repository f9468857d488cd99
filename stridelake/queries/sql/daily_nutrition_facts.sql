SELECT athlete_id, log_date, day_type, calories, protein_g, carbs_g, fat_g, maintenance_calories,
    goal_id, calories_goal, protein_g_goal, carbs_g_goal, fat_g_goal,
    calories - calories_goal AS calories_vs_goal,
    protein_g - protein_g_goal AS protein_g_vs_goal,
    round(100 * protein_g - 95 * protein_g_goal, 7) >= 0 AS hit_protein_goal,
    round(10 * abs(calories_vs_goal) - calories_goal, 8) <= 0 AS hit_calorie_goal,
    4 * (protein_g + carbs_g) + 9 * fat_g AS calories_from_macros,
    calories_3d_avg, protein_g_3d_avg, ifnull(runs, 0) AS runs, ifnull(run_km, 0) AS run_km
FROM daily_with_goals
NATURAL JOIN recent_intake
NATURAL LEFT JOIN (SELECT athlete_id, date_day AS log_date, runs, run_km FROM training_load_daily)
