SELECT *,
    round(distance_m / 10) / 100 AS distance_km,
    round(distance_m / 16.09344) / 100 AS distance_mi,
    CASE WHEN distance_m <> 0 THEN 1000 * moving_time_s / distance_m END AS avg_pace_s_per_km,
    avg_pace_s_per_km * 1.609344 AS avg_pace_s_per_mi,
    NOT distance_m < 200 AS is_valid_run
FROM stage_activities
