SELECT s.activity_id, elapsed_s, smooth_speed, threshold_speed, t.has_contrast,
    (smooth_speed >= threshold_speed - 1e-9) IS TRUE AS is_fast, if(is_fast, effort_id, NULL) AS effort_id
FROM smoothed_speed s
JOIN speed_thresholds t USING (activity_id)
ASOF LEFT JOIN efforts_of_all_runs e ON e.activity_id = s.activity_id AND elapsed_s >= first_fast_s
