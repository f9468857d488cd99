SELECT athlete_id, date_day FROM athlete_calendar
UNION ALL BY NAME
SELECT athlete_id, run_date AS date_day, km, moving_time_s FROM valid_runs
UNION ALL BY NAME
SELECT athlete_id, log_date AS date_day, 1 AS logged, calories, protein_g,
    (hit_protein_goal IS TRUE)::INT AS protein_hit, (hit_calorie_goal IS TRUE)::INT AS calorie_hit
FROM daily_nutrition_facts
WHERE goal_id IS NOT NULL
