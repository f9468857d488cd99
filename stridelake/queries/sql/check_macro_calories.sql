SELECT athlete_id, log_date, calories, 4 * (protein_g + carbs_g) + 9 * fat_g AS calories_from_macros
FROM stage_dailies
WHERE round(100 * abs(calories_from_macros - calories) - 15 * calories, 7) > 0
