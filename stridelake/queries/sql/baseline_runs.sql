SELECT *, distance_m / moving_time_s AS speed
FROM stage_activities
WHERE distance_m >= 1600 AND moving_time_s > 0 AND NOT is_manual_entry
