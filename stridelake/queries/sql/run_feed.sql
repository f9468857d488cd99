SELECT athlete_id, rank() OVER (PARTITION BY athlete_id ORDER BY run_date, r.activity_id)::INT AS seq,
    r.activity_id::VARCHAR AS activity_id, run_date, activity_name, 1000 * distance_km AS distance_m,
    moving_time_s, elapsed_time_s, elev_gain_m, avg_hr, max_hr, aerobic_decoupling_pct, is_negative_split,
    is_valid_run, is_manual_entry, workout_label
FROM run_facts r
