SELECT athlete_id, goal_id, valid_from, valid_to, g.calories_goal, count(log_date) AS days_logged,
    avg(calories) AS avg_calories, avg(protein_g) AS avg_protein_g,
    count(*) FILTER (hit_protein_goal) / nullif(count(log_date), 0) AS protein_goal_hit_rate,
    count(*) FILTER (hit_calorie_goal) / nullif(count(log_date), 0) AS calorie_goal_hit_rate
FROM goal_history g LEFT JOIN daily_nutrition_facts USING (athlete_id, goal_id)
GROUP BY ALL
