SELECT DISTINCT ON (activity_id, split_unit, split_number)
    athlete_id, activity_id, split_unit, split_number, distance_m, elapsed_time_s, pace_s_per_unit,
    grade_adj_pace_s_per_unit, avg_hr, avg_grade_pct, elev_gain_m, elev_loss_m
FROM readable_splits
ORDER BY synced_at DESC, 1, 5, 6, 7, 8, 9, 10, 11, 12
