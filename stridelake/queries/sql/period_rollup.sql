WITH kept AS (
    SELECT *, if(distance_unit = 'mi', 'mi', 'km') AS unit, if(unit = 'mi', 1.609344, 1)::DOUBLE AS factor,
        date_day - if(week_starts_on = 'sunday', dayofweek(date_day), isodow(date_day) - 1)::INT AS week_start
    FROM calendar_entries JOIN dataset_bounds USING (athlete_id) LEFT JOIN athlete_settings USING (athlete_id)
    WHERE CASE
        WHEN range_preset IN ('7', '14', '30', '60') THEN date_max - date_day < TRY_CAST(range_preset AS INT)
        WHEN range_preset = 'custom' THEN (date_day < range_from OR date_day > range_to) IS NOT TRUE
        ELSE true
    END
)
SELECT athlete_id, week_start, unit,
    count(km) AS runs, ifnull(sum(km), 0) / factor AS run_distance, max(km) / factor AS long_run_distance,
    sum(moving_time_s) / sum(km) * factor AS avg_pace_s_per_unit,
    sum(logged)::BIGINT AS days_logged, avg(calories) AS avg_calories, avg(protein_g) AS avg_protein_g,
    avg(protein_hit) AS protein_goal_hit_rate, avg(calorie_hit) AS calorie_goal_hit_rate
FROM kept
GROUP BY athlete_id, week_start, unit, factor
