SELECT r.athlete_id, activity_id, rep_number, origin, start_elapsed_s, rep_time_s, nominal_distance_m,
    rep_distance_m, pace_s_per_km, recovery_time_s
FROM reps_of_both_origins JOIN valid_runs r USING (activity_id) LEFT JOIN last_saves USING (activity_id)
WHERE CASE origin
    WHEN 'detected' THEN run_type IS DISTINCT FROM 'normal'
    ELSE run_type = 'workout' AND activity_id NOT IN (SELECT activity_id FROM detect_reps)
END
