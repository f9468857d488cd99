SELECT DISTINCT ON (activity_id) * EXCLUDE (lap, synced_at)
FROM readable_laps
ORDER BY lap, synced_at DESC, athlete_id, activity_name, run_date, distance_m, moving_time_s,
    elapsed_time_s, elev_gain_m, avg_hr, max_hr, is_manual_entry
