SELECT athlete_id, activity_id, activity_name, run_date, distance_km, distance_mi, moving_time_s, elapsed_time_s,
    avg_pace_s_per_km, avg_pace_s_per_mi, elev_gain_m, ifnull(avg_hr, avg_hr_time_weighted) AS avg_hr, max_hr,
    is_manual_entry, hr_coverage_pct, COLUMNS('hr_zone_'), aerobic_decoupling_pct,
    full_km_splits, fastest_km_pace_s, km_pace_stddev_s, is_negative_split,
    workout_label IS NOT NULL AS is_interval_workout, workout_rep_count, workout_label, is_valid_run
FROM run_measures
NATURAL LEFT JOIN sensor_metrics
NATURAL LEFT JOIN split_metrics
NATURAL LEFT JOIN workout_labels
