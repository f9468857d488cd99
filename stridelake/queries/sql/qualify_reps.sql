SELECT activity_id, effort_id, secs AS rep_time_s, gps AS gps_distance_m, nominal AS nominal_distance_m,
    usual_speed, has_contrast, is_hard, is_workout
FROM judged_efforts
