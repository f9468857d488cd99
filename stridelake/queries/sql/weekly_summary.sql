SELECT athlete_id, date_day - (isodow(date_day) - 1)::INT AS week_start,
    count(km) AS runs, ifnull(sum(km), 0)::DOUBLE AS run_km, max(km)::DOUBLE AS long_run_km,
    sum(moving_time_s) / sum(km) AS avg_pace_s_per_km,
    sum(logged)::BIGINT AS days_logged, avg(calories) AS avg_calories, avg(protein_g) AS avg_protein_g,
    avg(protein_hit) AS protein_goal_hit_rate, avg(calorie_hit) AS calorie_goal_hit_rate
FROM calendar_entries
GROUP BY ALL
