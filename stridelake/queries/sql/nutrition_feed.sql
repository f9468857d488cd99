SELECT athlete_id, rank() OVER (PARTITION BY athlete_id ORDER BY log_date)::INT AS seq,
    log_date, day_type, calories, calories_goal, protein_g, protein_g_goal, hit_calorie_goal, hit_protein_goal
FROM daily_nutrition_facts
