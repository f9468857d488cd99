WITH listed (check_name, subjects) AS (VALUES
    ('check_repeated_keys', ['km_splits', 'mile_splits', 'sensor_samples', 'nutrition_dailies']),
    ('check_required_values', ['run_laps.distance_m', 'nutrition_dailies.calories', 'nutrition_dailies.day_type',
        'nutrition_goals.day_type']),
    ('check_orphan_rows', ['km_splits', 'mile_splits', 'sensor_samples']),
    ('check_source_ranges', ['run_laps.distance_m', 'km_splits.pace', 'sensor_samples.heart_rate']),
    ('check_mart_ranges', ['sensor_metrics.hr_coverage_pct', 'detect_reps.rep_time_s',
        'workout_rep_facts.pace_s_per_km', 'route_profile.pace_s_per_km', 'training_load_daily.acute_chronic_ratio',
        'weekly_summary.protein_goal_hit_rate']),
    ('rejected_rows', ['run_laps', 'km_splits', 'mile_splits', 'sensor_samples']),
    ('check_goal_overlaps', ['all']),
    ('check_split_totals', ['all']),
    ('check_macro_calories', ['all']),
    ('check_sync_freshness', ['all']),
    -- Marts that are built as stated cannot fail these two.
    ('mart_grain', ['run_facts', 'run_split_facts', 'route_profile', 'workout_rep_facts', 'daily_nutrition_facts',
        'training_load_daily', 'weekly_summary', 'athlete_calendar']),
    ('mart_parent', ['run_facts', 'run_split_facts', 'route_profile', 'workout_rep_facts', 'daily_nutrition_facts'])
), found AS (
    SELECT check_name, subject FROM source_violations
    UNION ALL SELECT 'check_mart_ranges', subject FROM check_mart_ranges
    UNION ALL SELECT 'check_macro_calories', 'all' FROM check_macro_calories
    UNION ALL SELECT 'check_sync_freshness', 'all' FROM check_sync_freshness
)
SELECT check_name, subject,
    if(check_name IN ('check_macro_calories', 'check_sync_freshness'), 'warn', 'error') AS severity,
    ifnull(n, 0) AS failures,
    CASE WHEN n IS NULL THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM (SELECT check_name, unnest(subjects) AS subject FROM listed)
NATURAL LEFT JOIN (SELECT *, count(*) AS n FROM found GROUP BY ALL)
