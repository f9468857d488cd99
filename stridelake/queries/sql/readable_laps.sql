SELECT * FROM (
    SELECT athlete_id, activity_id, activity_name,
        $date(run_date) AS run_date,
        $number(session_distance_m) AS distance_m,
        $number(session_moving_time_s) AS moving_time_s,
        $number(session_elapsed_time_s) AS elapsed_time_s,
        $number(session_elev_gain_m) AS elev_gain_m,
        $number(session_avg_hr) AS avg_hr,
        $number(session_max_hr) AS max_hr,
        lap_name IS NOT DISTINCT FROM 'Manual entry' AS is_manual_entry,
        $number(lap) AS lap,
        synced_at
    FROM run_laps
)
WHERE activity_id IS NOT NULL AND run_date IS NOT NULL
