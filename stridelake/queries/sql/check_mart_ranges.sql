WITH judged (subject, row_key, found_value, low, high) AS (
    SELECT 'sensor_metrics.hr_coverage_pct', activity_id::VARCHAR, hr_coverage_pct, 0, 1 FROM sensor_metrics
    UNION ALL
    SELECT 'detect_reps.rep_time_s', activity_id || '|' || rep_number, rep_time_s, 30, 3600 FROM detect_reps
    UNION ALL
    SELECT 'workout_rep_facts.pace_s_per_km', activity_id || '|' || rep_number, pace_s_per_km, 120, 600
    FROM workout_rep_facts
    UNION ALL
    SELECT 'route_profile.pace_s_per_km', activity_id || '|' || segment_index, pace_s_per_km, 0, 86400
    FROM route_profile
    UNION ALL
    SELECT 'training_load_daily.acute_chronic_ratio', athlete_id || '|' || date_day, acute_chronic_ratio, 0, 4
    FROM training_load_daily
    UNION ALL
    SELECT 'weekly_summary.protein_goal_hit_rate', athlete_id || '|' || week_start, protein_goal_hit_rate, 0, 1
    FROM weekly_summary
)
SELECT subject, row_key, found_value FROM judged WHERE round(found_value, 9) NOT BETWEEN low AND high
