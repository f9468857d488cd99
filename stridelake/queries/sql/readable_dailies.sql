SELECT * FROM (
    SELECT athlete_id, $date(log_date) AS log_date, day_type,
        $number(protein) AS protein_g,
        $number(carbs) AS carbs_g,
        $number(fat) AS fat_g,
        $number(calories) AS calories,
        $number(maintenance_calories) AS maintenance_calories,
        synced_at
    FROM nutrition_dailies
)
WHERE log_date IS NOT NULL
