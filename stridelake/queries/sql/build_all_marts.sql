WITH amounts (athlete_id, mart, amount) AS (
    SELECT athlete_id, 'run_facts', distance_km FROM run_facts
    UNION ALL SELECT athlete_id, 'run_split_facts', distance_m FROM run_split_facts
    UNION ALL SELECT athlete_id, 'route_profile', distance_m FROM route_profile
    UNION ALL SELECT athlete_id, 'workout_rep_facts', rep_distance_m FROM workout_rep_facts
    UNION ALL SELECT athlete_id, 'daily_nutrition_facts', calories FROM daily_nutrition_facts
    UNION ALL SELECT athlete_id, 'training_load_daily', acute_7d_km FROM training_load_daily
    UNION ALL SELECT athlete_id, 'weekly_summary', run_km FROM weekly_summary
    UNION ALL SELECT athlete_id, 'athlete_calendar', has_run_coverage::INT FROM athlete_calendar
), expected AS (
    SELECT athlete_id, unnest(['run_facts', 'run_split_facts', 'route_profile', 'workout_rep_facts',
        'daily_nutrition_facts', 'training_load_daily', 'weekly_summary', 'athlete_calendar']) AS mart
    FROM dataset_bounds
)
SELECT athlete_id, expected.mart, count(amounts.mart) AS row_count, ifnull(sum(amount), 0) AS control_total
FROM expected NATURAL LEFT JOIN amounts
GROUP BY ALL
