SELECT athlete_id, log_date, goal_id, calories, calories_goal, protein_g, protein_g_goal,
    hit_protein_goal, hit_calorie_goal
FROM daily_nutrition_facts
