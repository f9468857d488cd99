SELECT DISTINCT ON (athlete_id, log_date) * EXCLUDE (synced_at)
FROM readable_dailies
ORDER BY synced_at DESC, day_type, protein_g, carbs_g, fat_g, calories, maintenance_calories
