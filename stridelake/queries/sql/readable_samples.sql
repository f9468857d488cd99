SELECT athlete_id, activity_id,
    TRY_CAST(round($number(time_s)) AS INT) AS elapsed_s,
    $number(distance_m) AS distance_m,
    $number(heartrate) AS heart_rate_bpm,
    $number(altitude) AS altitude_m,
    $number(velocity_smooth) AS speed_m_s,
    synced_at
FROM sensor_samples
WHERE activity_id IS NOT NULL AND elapsed_s IS NOT NULL
